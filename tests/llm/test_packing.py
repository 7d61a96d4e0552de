import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    reference_token_ids,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    make_documents,
)
from tillstream.llm.packing import (
    AttentionCost,
    Piece,
    assemble_sequences,
    pack_by_cost,
    pack_documents,
)
from tillstream.llm.queries import packed_pieces, read_table
from tillstream.llm.tokenizing import Encoding

TOKENIZER_FILE = "word_bpe_49k.json"
COST = AttentionCost(linear=1, quadratic=1)


def brute_force_pack(lengths: list[int], capacity: int) -> list[Piece]:
    sequences = range(-(-sum(lengths) // capacity))
    used_tokens = Counter()
    costs = Counter()
    pieces = []
    pending = [(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda entry: (-entry[0], entry[1]))
        remaining, doc_index, start = pending.pop(0)
        if candidates := [
            seq for seq in sequences if used_tokens[seq] + remaining <= capacity
        ]:
            sequence = min(candidates, key=lambda seq: costs[seq])
        else:
            sequence = min(sequences, key=lambda seq: (used_tokens[seq], costs[seq]))
        length = min(remaining, capacity - used_tokens[sequence])
        pieces.append(Piece(sequence, used_tokens[sequence], doc_index, start, length))
        used_tokens[sequence] += length
        costs[sequence] += COST(length)
        if length < remaining:
            pending.append((remaining - length, doc_index, start + length))
    return pieces


def sequence_lengths(pieces) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 80), max_size=40), st.integers(1, 50))
def test_heap_based_packing_matches_brute_force(lengths, capacity):
    assert list(pack_by_cost(lengths, capacity, COST)) == brute_force_pack(
        lengths, capacity
    )


def test_max_sequence_cost_is_lower_than_with_concatenation():
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(5, 1)) + 1, 1500) for _ in range(3000)]
    balanced_costs = Counter()
    concat_costs = Counter()
    position = 0
    for piece in pack_by_cost(lengths, 4096, COST):
        balanced_costs[piece.sequence] += COST(piece.length)
    for length in lengths:
        head_length = min(length, 4096 - position % 4096)
        concat_costs[position // 4096] += COST(head_length)
        concat_costs[position // 4096 + 1] += COST(length - head_length)
        position += length
    assert max(balanced_costs.values()) < 0.75 * max(concat_costs.values())


def test_packs_each_token_once_into_fewest_sequences(spark, recorded_dir):
    pieces = packed_pieces(spark, recorded_dir).orderBy("start").collect()
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)

    for row in read_table(spark, recorded_dir, "documents").collect():
        token_ids = np.array(reference_token_ids(TOKENIZER_FILE, row.text), "<u4")
        start = 0
        for piece in pieces_by_doc[row.doc_id]:
            assert (piece.start, piece.doc_tokens) == (start, len(token_ids))
            assert piece.ids_crc32 == crc32(token_ids[start : start + piece.length])
            start += piece.length
        assert start == len(token_ids)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and len(lengths) == -(-sum(lengths) // 4096)


def test_packs_and_assembles_all_edge_case_rows(spark):
    pieces_df = pack_documents(
        edge_case_documents(spark),
        Encoding.named(TOKENIZER_FILE, 2),
        512,
        pool_bytes=60_000,
    )
    sequences = assemble_sequences(pieces_df).collect()
    token_counts = Counter(
        token for row in sequences for token in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert token_counts == Counter(
        token
        for row in edge_case_rows()
        for token in reference_token_ids(TOKENIZER_FILE, row[1])
    )
    assert max(sequence_lengths(pieces_df.collect())) <= 512
    assert all(
        row.offsets[0] == 0 and row.offsets == sorted(row.offsets) for row in sequences
    )


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = make_documents(spark, [generate_text(seed, 20) for seed in range(60)])
    coalesced_result, repartitioned_result = (
        to_multiset(
            pack_documents(
                input_df, Encoding.named(TOKENIZER_FILE, 2), 128, pool_bytes=3000
            )
        )
        for input_df in (docs_df.coalesce(1), docs_df.repartition(5))
    )
    assert coalesced_result == repartitioned_result


def test_heavily_duplicated_row_is_distributed_across_pools(spark):
    docs_df = spark.range(0, 4000, 1, 16).select(
        F.lit(1).alias("doc_id"), F.lit("a b").alias("text")
    )
    pieces_df = pack_documents(
        docs_df, Encoding.named(TOKENIZER_FILE, 2), 63, pool_bytes=2000
    )
    pieces_per_pool = to_multiset(
        pieces_df.select(F.shiftright("sequence_id", 32))
    ).values()
    assert sum(pieces_per_pool) == 4000 and max(pieces_per_pool) <= 1000
