"""Range filters that can be pushed down to a Parquet scan to skip files and row groups."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join

# How many partition ranges the pushdown filter covers, and how many terms they are merged into.
_LISTED_PARTITIONS = 4096
_MAX_FILTER_TERMS = 32


def filter_by_ranges(
    df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    others: bool = False,
) -> DataFrame:
    """Keep rows whose `position_col` is between their partition's `first` and `last`, inclusive.

    Partitions missing from `ranges_df` are kept only if `others` is true. A coarse pushdown filter
    skips nearly all unwanted rows before they are read, and a join then applies the exact ranges.
    """
    ranges_df = ranges_df.select(*keys, "first", "last")
    range_rows = ranges_df.orderBy(*keys).limit(_LISTED_PARTITIONS).collect()
    predicates = [
        _build_range_predicates(group, keys, position_col)
        for group in _group_adjacent_ranges(range_rows, len(keys))
    ]
    scan_filter = reduce(
        or_,
        (key_filter & range_filter for key_filter, range_filter in predicates),
        F.lit(False),
    )
    if others or len(range_rows) == _LISTED_PARTITIONS:
        scan_filter |= reduce(
            and_, (~key_filter for key_filter, _ in predicates), F.lit(True)
        )
    in_range = F.coalesce(
        F.col(position_col).between(F.col("first"), F.col("last")), F.lit(others)
    )
    return (
        lookup_join(df.filter(scan_filter), ranges_df, keys)
        .filter(in_range)
        .select(*df.columns)
    )


def between_keys(
    keys: Sequence[str], lower: Sequence[Column], upper: Sequence[Column]
) -> Column:
    """Build the lexicographic predicate `lower <= keys <= upper` for non-null key columns."""
    lower_filter = upper_filter = F.lit(True)
    for key, low, high in reversed(
        list(zip(map(F.col, keys), lower, upper, strict=True))
    ):
        lower_filter = (key > low) | ((key == low) & lower_filter)
        upper_filter = (key < high) | ((key == high) & upper_filter)
    # A separate range on the first key can be pushed down to a source that has only that key.
    return F.col(keys[0]).between(lower[0], upper[0]) & lower_filter & upper_filter


def _group_adjacent_ranges(ranges: list, n_keys: int) -> list[list]:
    """Group adjacent ranges whose keys differ only in the last column."""
    max_size = -(-len(ranges) // _MAX_FILTER_TERMS)
    groups = []
    for row in ranges:
        if (
            groups
            and len(groups[-1]) < max_size
            and groups[-1][0][: n_keys - 1] == row[: n_keys - 1]
        ):
            groups[-1].append(row)
        else:
            groups.append([row])
    return groups


def _build_range_predicates(
    group: list, keys: Sequence[str], position_col: str
) -> tuple[Column, Column]:
    key_filter = reduce(
        and_, (F.col(key).isin(sorted({row[key] for row in group})) for key in keys)
    )
    lower = min(row["first"] for row in group)
    upper = max(row["last"] for row in group)
    return key_filter, F.col(position_col).between(lower, upper)
