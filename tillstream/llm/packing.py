"""Pack tokenised documents into full training sequences with balanced compute cost.

With attention masked per document, a sequence of a few long documents takes longer than one of
many short documents, and a training step waits for its slowest sequence.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    binary_array,
    sanitize_utf8,
    lengths_to_offsets,
    concat_ranges,
)
from tillstream.llm.shipping import ship_library
from tillstream.llm.tokenizing import Encoding
from tillstream.operators.joins import find_hot_key_hashes
from tillstream.session import SHUFFLE_PARTITIONS

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, cost double, ids binary"
)
# Per-row overhead added to the text size, so that pools of empty texts are also bounded.
_ROW_BYTES = 16
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of `n` tokens: `linear * n + quadratic * n * n`.

    A transformer layer with hidden size `h` takes about `24 h^2 n + 4 h n^2` operations. The
    defaults assume a hidden size of 2048, normalised to the linear cost of one token.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, num_tokens):
        return (self.linear + self.quadratic * num_tokens) * num_tokens


class Piece(NamedTuple):
    """A document slice of `length` tokens from `start`, placed at `offset` in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int = 4096,
    cost_model: AttentionCost = AttentionCost(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise `text` and pack it into sequences of at most `capacity` tokens.

    Returns one row per piece: the document's `doc_id` and `doc_tokens`, the piece's `start`,
    `length` and `cost`, its `sequence_id` and `offset`, and its token `ids` as little-endian
    unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Documents are hash-partitioned into pools of about `pool_bytes` of text. Each pool is packed
    into the minimum number of sequences, so it has less than one sequence of padding.

    Null or empty text encodes to just the EOS token. Every row is packed, including those with a
    null or duplicate id; ties in length go to the smaller id. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    ship_library(docs.sparkSession)

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, token_counts = encoding.encode(pool["text"].combine_chunks())
        pieces = np.array(
            sorted(pack_by_cost(token_counts.tolist(), capacity, cost_model)), np.int64
        )
        sequence, offset, doc_index, start, length = pieces.T
        packed_ids = token_ids[
            concat_ranges(lengths_to_offsets(token_counts)[doc_index] + start, length)
        ]
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": token_counts[doc_index],
                "sequence_id": (key[0].as_py() << _SEQUENCE_BITS) + sequence,
                "offset": offset,
                "cost": cost_model(length.astype(np.float64)),
                "ids": binary_array(packed_ids, lengths_to_offsets(length)),
            }
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    return (
        _partition_into_pools(texts, pool_bytes)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its unpadded `ids`, piece `offsets` and `cost`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("cost").alias("cost"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            "cost",
        )
    )


def pack_by_cost(
    lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> Iterator[Piece]:
    """Greedily assign each document, longest first, to the lowest-cost sequence it fits in.

    A document that fits nowhere is split: it fills the emptiest sequence and the rest is requeued.
    """
    queue = sorted((-length, doc_index, 0) for doc_index, length in enumerate(lengths))
    cost_heap: list[tuple[float, int, int]] = []
    # Sequences stay in this heap, emptiest first, until the next document is short enough to fit.
    usage_heap = [
        (0, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    while queue:
        neg_length, doc_index, start = heapq.heappop(queue)
        required = -neg_length
        while usage_heap and usage_heap[0][0] + required <= capacity:
            used, total_cost, sequence = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (total_cost, sequence, used))
        while cost_heap and cost_heap[0][2] + required > capacity:
            total_cost, sequence, used = heapq.heappop(cost_heap)
            heapq.heappush(usage_heap, (used, total_cost, sequence))

        if cost_heap:
            total_cost, sequence, used = heapq.heappop(cost_heap)
        else:
            used, total_cost, sequence = heapq.heappop(usage_heap)
        length = min(required, capacity - used)
        yield Piece(sequence, used, doc_index, start, length)
        heapq.heappush(
            usage_heap, (used + length, total_cost + cost_model(length), sequence)
        )
        if length < required:
            heapq.heappush(queue, (length - required, doc_index, start + length))


def _partition_into_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    num_pools = (texts.agg(F.sum(row_bytes)).first()[0] or 0) // pool_bytes + 1
    hash_cols = [F.col("doc_id"), F.col("text")]
    if hot_key_hashes := find_hot_key_hashes(texts, ["doc_id"]):
        # Salt hot keys with the input partition id so identical rows do not all land in one pool.
        hash_cols.append(
            F.when(F.xxhash64("doc_id").isin(hot_key_hashes), F.spark_partition_id())
        )
    pooled = texts.withColumn(
        "pool", F.pmod(F.xxhash64(*hash_cols), F.lit(num_pools)).cast("int")
    )
    # Pools are similar in size, so assign them round-robin. Hash partitioning would cause skew.
    num_partitions = min(
        num_pools, int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    )
    return pooled.repartitionById(num_partitions, "pool")
