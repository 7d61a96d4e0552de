from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import to_multiset, edge_case_documents, edge_case_rows
from tillstream.llm.queries import document_shards
from tillstream.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == indices.tolist()
    assert permutation.backward(positions).tolist() == indices.tolist()


def test_permutation_decorrelates_adjacent_indices_and_depends_on_seed():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for left, right in [
        (indices, positions_a),
        (positions_a[:-1], positions_a[1:]),
        (positions_a, positions_b),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_permutation_supports_random_access_in_large_corpus():
    permutation = FeistelPermutation(50_000_000_001)
    (position,) = permutation.forward([49_999_999_999])
    assert permutation.backward([position]).tolist() == [49_999_999_999]
    with pytest.raises(ValueError):
        permutation.forward([-1])


def test_assigns_shards_by_row_number_regardless_of_partitioning(
    spark, many_partitions
):
    docs_df = spark.range(-500, 1000, 7).toDF("doc_id")
    doc_ids = range(-500, 1000, 7)
    positions = FeistelPermutation(len(doc_ids), seed=5).forward(
        np.arange(len(doc_ids))
    )
    expected = Counter(
        (doc_id, row_number, positions[row_number] % 6, positions[row_number] // 6)
        for row_number, doc_id in enumerate(doc_ids)
    )
    for input_df in (docs_df.coalesce(1), docs_df.repartition(5)):
        assert to_multiset(assign_shards(input_df, 6, seed=5)) == expected


def test_edge_case_rows_get_contiguous_slots_and_keep_columns(spark, many_partitions):
    docs_df = edge_case_documents(spark)
    sharded_df = assign_shards(docs_df, 4)
    assert sorted(row.slot * 4 + row.shard for row in sharded_df.collect()) == [
        *range(len(edge_case_rows()))
    ]
    assert to_multiset(sharded_df.drop("row_number", "shard", "slot")) == to_multiset(
        docs_df.drop("shard")
    )
    assert to_multiset(sharded_df) == to_multiset(
        assign_shards(docs_df.repartition(3), 4)
    )


def test_sizes_and_checksums_use_utf8_bytes(spark, odd_corpus):
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in edge_case_rows()
    ]
    actual_df = document_shards(spark, odd_corpus).select(
        "doc_id", "size", "text_crc32"
    )
    assert to_multiset(actual_df) == Counter(
        (doc_id, len(content) + 16, crc32(content)) for doc_id, content in encoded_docs
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path, many_partitions):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(30)]
