-- Each store as its latest change, or else the first list, has it.
SELECT store_id, city, region, change_id, changed_at
FROM (SELECT * FROM stores UNION ALL BY NAME SELECT * FROM store_changes)
QUALIFY row_number() OVER (
    PARTITION BY store_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
