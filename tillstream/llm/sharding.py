"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

Given the row count and the seed, a row's position can be computed from its row number and vice
versa. A data loader can therefore resume anywhere without a stored permutation. See Black and
Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import floor_div
from tillstream.llm.shipping import ship_library
from tillstream.llm.words import splitmix64, generate_seeded_keys
from tillstream.operators.scans import with_row_index


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection of the integers from 0 to `size - 1`."""

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, generate_seeded_keys(self.rounds, self.seed))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position."""
        return self._walk(positions, generate_seeded_keys(self.rounds, self.seed)[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk until every value is in range. The cipher's domain is under `4 * size`."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 to {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> shift, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right + key) & mask)
        return (right << shift) | left


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's `row_number` in the given order, and its `shard` and `slot` after shuffling.

    Position `p` of the permutation maps to slot `p // num_shards` of shard `p % num_shards`, so
    shard row counts differ by at most one and slots are contiguous. Duplicate texts are distributed
    like any other rows. The result does not depend on how the input is partitioned.

    Null keys sort first, and ties are broken by a hash of the row. Duplicate rows each get a slot.
    Existing `row_number`, `shard` and `slot` columns are overwritten. Empty input returns an empty
    DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(df.sparkSession)
    keyed = df.select(
        F.struct("*").alias("row"),
        F.struct(*order_by).alias("key"),
        F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})).alias("content"),
        # Identical rows are interchangeable. The partition id lets range partitioning split them.
        F.spark_partition_id().alias("origin"),
    )
    numbered = with_row_index(keyed, "number", ["key", "content", "origin"])
    permutation = FeistelPermutation(numbered.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    sharded_row = (
        F.col("row")
        .withField("row_number", F.col("number"))
        .withField("shard", (F.col("position") % num_shards).cast("int"))
        .withField("slot", floor_div("position", num_shards))
    )
    with_position = numbered.withColumn("position", permute("number"))
    return with_position.select(sharded_row.alias("row")).select("row.*")


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by `shard`, with rows in `slot` order when files are read by name."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
