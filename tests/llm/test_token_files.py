from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    reference_token_ids,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    make_documents,
)
from tillstream.llm.batches import lengths_to_offsets
from tillstream.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from tillstream.llm.queries import read_table, token_file_index
from tillstream.llm.token_files import TokenFile, read_token_files, write_token_files
from tillstream.llm.tokenizing import Encoding

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_STRATEGY = (
    st.integers(0, 5) | st.integers(0, 70_000) | st.sampled_from([2**31, 2**32 - 1])
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(TOKEN_ID_STRATEGY, min_size=1),
    st.integers(1, 40),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_blocks_round_trip(pattern, repeats, percentile):
    values = np.array(pattern * repeats, np.uint32)
    encoded, block_sizes = encode_blocks(values, percentile)
    assert len(encoded) == block_sizes.sum()
    assert (
        decode_blocks(encoded, lengths_to_offsets(block_sizes)[:-1])[
            : len(values)
        ].tolist()
        == values.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 40_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[[5, 77]] = 40_000 + 2**20
    encoded, _ = encode_blocks(values, 90)
    assert int.from_bytes(encoded[:4], "little") == 40_000
    assert list(encoded[4:7]) == [3, 2, 18]
    assert len(encoded) == 7 + BLOCK_SIZE * 3 // 8 + 7


def test_index_matches_reference_tokenizer(spark, recorded_dir):
    expected, start = Counter(), 0
    for row in sorted(read_table(spark, recorded_dir, "documents").collect()):
        token_ids = np.array(reference_token_ids(TOKENIZER_FILE, row.text), "<u4")
        expected[row.doc_id, start, len(token_ids), crc32(token_ids)] += 1
        start += len(token_ids)
    assert to_multiset(token_file_index(spark, recorded_dir)) == expected


def test_edge_case_rows_round_trip_in_doc_id_order_across_files(
    spark, tmp_path, many_partitions
):
    output_dir = tmp_path / "two words"
    write_token_files(
        edge_case_documents(spark),
        str(output_dir),
        Encoding.named(TOKENIZER_FILE, 2),
        tokens_per_file=9,
    )
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    assert len(list(output_dir.glob("*.tokens"))) > 8
    assert [row.start for row in rows] == lengths_to_offsets(
        [row.n_tokens for row in rows]
    )[:-1].tolist()
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in rows
    ) == Counter(
        (doc_id, *reference_token_ids(TOKENIZER_FILE, text))
        for doc_id, text, *_ in edge_case_rows()
    )


def test_block_index_supports_range_reads(spark, tmp_path):
    texts = [generate_text(seed, 150) for seed in range(3)]
    write_token_files(
        make_documents(spark, texts), str(tmp_path), Encoding.named(TOKENIZER_FILE, 2)
    )
    expected_ids = [
        token for text in texts for token in reference_token_ids(TOKENIZER_FILE, text)
    ]
    (path,) = tmp_path.glob("*.tokens")

    token_file = TokenFile(pa.BufferReader(path.read_bytes()))
    for start, stop in [
        (0, 0),
        (0, 1),
        (127, 129),
        (128, 256),
        (300, len(expected_ids)),
    ]:
        assert token_file.ids(start, stop).tolist() == expected_ids[start:stop]
    with pytest.raises(IndexError):
        token_file.ids(0, len(expected_ids) + 1)
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, ["a"]),
            str(tmp_path),
            Encoding.named(TOKENIZER_FILE, 2),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]
