"""Store a tokenised corpus as compressed binary files that support random access.

A folder contains `.tokens` files, which form one token sequence in file name order, and a Parquet
`manifest` with the global offset of each file's first token. The file layout (little-endian) is:

    blocks          the concatenated token ids of all documents, encoded with `pfor`
    block index     the byte offset of each block, then the end of the last, as 64-bit integers
    documents       per document: id (64 bits), null flag for the id (8) and token count (64)
    footer          the block and document counts (64 bits each), then the magic bytes
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    binary_array,
    bounded_ranges,
    sanitize_utf8,
    lengths_to_offsets,
    text_ranges,
)
from tillstream.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from tillstream.llm.shipping import ship_library
from tillstream.llm.task_files import create_output_folder, open_file, publishing
from tillstream.llm.tokenizing import TOKEN_ID_DTYPE, Encoding
from tillstream.storage.files import FileSystemClient
from tillstream.storage.workspace import materialize

_MAGIC = b"PFORTOK1"
_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = "file string, first_token long, n_tokens long"
_IDS_PER_BATCH = 1024 * BLOCK_SIZE


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    percentile: float = 90,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Tokenise each `text` and write the token ids to a new `folder`, in ascending `doc_id` order.

    Each block's bit width fits `percentile` per cent of its values. A task rolls over to a new
    file once the current one reaches `tokens_per_file`. The manifest is written last and marks the
    output as complete. Task retries are idempotent: they overwrite files with identical content.

    A null or empty text produces only the end-of-document token. Null `doc_id` values sort first,
    ties are broken by a hash of the text, and duplicate rows are preserved. Other columns are
    ignored. Empty input produces a folder that reads back as an empty DataFrame.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    folder = create_output_folder(docs.sparkSession, folder)
    ship_library(docs.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id = TaskContext.get().partitionId()
        slices = (
            batch[a:b] for batch in batches for a, b in text_ranges(batch["text"])
        )
        offset = 0
        for file_index, first_slice in enumerate(slices):
            name = f"part-{part_id:06d}-{file_index:05d}.tokens"
            with publishing(f"{folder}/{name}") as stream:
                writer = _FileWriter(stream, percentile)
                for rows in chain([first_slice], slices):
                    writer.add(rows["doc_id"], *encoding.encode(rows["text"]))
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            entry = {
                "part": part_id,
                "file": name,
                "in_part": offset,
                "n_tokens": writer.n_tokens,
            }
            offset += writer.n_tokens
            yield pa.RecordBatch.from_pylist([entry])

    # The last two keys let a heavily skewed doc_id be split across range partitions.
    sort_keys = ("doc_id", "content", "origin")
    files = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            "text",
            F.xxhash64("text").alias("content"),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_utf8("text"))
        .mapInArrow(
            write_partition, "part long, file string, in_part long, n_tokens long"
        )
    )
    # This unpartitioned window is safe: it only sees one row per write task.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.groupBy("part").agg(
        F.sum(F.sum("n_tokens")).over(preceding).alias("before")
    )
    first_token = (F.coalesce("before", F.lit(0)) + F.col("in_part")).alias(
        "first_token"
    )
    manifest = files.join(offsets, "part").select("file", first_token, "n_tokens")
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    folder = FileSystemClient(spark, folder).qualified(folder)
    ship_library(spark)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["first_token"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file that fetches only the required blocks."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = max(source.size() - _FOOTER.size, 0)
        footer = source.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        index_bytes = 8 * (n_blocks + 1)
        metadata_bytes = index_bytes + n_documents * _DOCUMENT_DTYPE.itemsize
        metadata = source.read_at(metadata_bytes, footer_offset - metadata_bytes)
        self._source = source
        self._block_starts = np.frombuffer(metadata, "<i8", n_blocks + 1)
        self._documents = np.frombuffer(metadata, _DOCUMENT_DTYPE, offset=index_bytes)
        self.offsets = lengths_to_offsets(self._documents["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range [`start`, `stop`), relative to this file."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file has {self.offsets[-1]} ids")
        first_block, offset = divmod(start, BLOCK_SIZE)
        bounds = self._block_starts[first_block : -(-stop // BLOCK_SIZE) + 1]
        data = self._source.read_at(bounds[-1] - bounds[0], bounds[0])
        return decode_blocks(data, bounds[:-1] - bounds[0])[
            offset : offset + stop - start
        ]

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches, with token offsets starting at `first_token`."""
        for start, stop in bounded_ranges(self._documents["n_tokens"], _IDS_PER_BATCH):
            entries = self._documents[start:stop]
            offsets = self.offsets[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["is_null"].copy()
                    ),
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(
                        self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


class _FileWriter:
    """Writes blocks as they fill, buffering only the block index and document table to the end."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.n_tokens = 0
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray) -> None:
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_null()),
            token_counts,
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        sizes = np.concatenate(self._block_sizes)
        documents = np.concatenate(self._documents)
        self._stream.write(lengths_to_offsets(sizes).astype("<i8").tobytes())
        self._stream.write(documents.tobytes())
        self._stream.write(_FOOTER.pack(len(sizes), len(documents), _MAGIC))

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), _IDS_PER_BATCH):
            data, sizes = encode_blocks(
                ids[start : start + _IDS_PER_BATCH], self._percentile
            )
            self._stream.write(data)
            self._block_sizes.append(sizes)
