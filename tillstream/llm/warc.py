"""Write pages to WARC archives and read them back, reassembling segmented records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import sanitize_utf8
from tillstream.llm.shipping import ship_library
from tillstream.llm.task_files import create_output_folder, open_file, publishing
from tillstream.llm.warc_records import (
    MalformedRecordError,
    encode_base32,
    build_chunked_response,
    read_records,
    record_id,
    extract_response_payload,
    write_record,
)
from tillstream.operators.joins import lookup_join
from tillstream.storage.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_RECORD_BYTES = 512
# Maps each column name to the WARC header field it is read from.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEADER_TYPE = pa.struct([(name, pa.string()) for name in _HEADER_FIELDS])
_CONTENT_TYPE = pa.struct(
    [("payload", pa.binary()), ("digest", pa.string()), ("problem", pa.string())]
)
# Segments populate the raw `block`; all other records populate the decoded `content`.
_STORED_RECORD_SCHEMA = pa.schema(
    [("head", _HEADER_TYPE), ("block", pa.binary()), ("content", _CONTENT_TYPE)]
)
_SHA1 = re.compile(r"sha1:([a-z2-7]{32})", re.IGNORECASE)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds and the record date used when writing archives.

    Payloads are encoded in HTTP chunks of `chunk_bytes`. A response larger than `segment_bytes`
    is split into continuation records, which roll over to the next file once the current one
    reaches `file_bytes`. Payloads smaller than `revisit_bytes` are not deduplicated.
    """

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 1 << 30
    revisit_bytes: int = 0
    date: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout | None = None
) -> None:
    """Write a record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new `folder`.

    Payloads are deduplicated: the row with the largest `page_id` becomes the response record and
    the rest become revisit records. Ties go to the largest URL, and among duplicate rows all but
    one are revisits.

    Null HTML becomes an empty payload, null ids sort lowest, and a null URL is written as
    `about:blank`. Other columns are ignored. Empty input produces an empty folder. Task retries
    are idempotent: they overwrite files with identical content.
    """
    layout = layout or ArchiveLayout()
    folder = create_output_folder(pages.sparkSession, folder)
    ship_library(pages.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"{folder}/part-{TaskContext.get().partitionId():06d}"
        captures = chain.from_iterable(batch.to_pylist() for batch in batches)
        members = chain.from_iterable(
            _encode_gzip_members(capture, folder, f"{prefix}/{capture_index}", layout)
            for capture_index, capture in enumerate(captures)
        )
        for file_index, first_member in enumerate(members):
            with publishing(f"{prefix}-{file_index:05d}.warc.gz") as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    if stream.tell() >= layout.file_bytes:
                        break
        yield from ()

    sort_keys = ("key", "page_id", "url", "is_revisit", "sha1")
    captures = _build_captures(pages, layout.revisit_bytes).sortWithinPartitions(
        *sort_keys
    )
    captures.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per logical record from the `.warc` and `.warc.gz` files in `folder`.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, the decoded
    `payload` and its `payload_digest`. Revisit records have no payload, only a declared digest.

    Corruption is reported in `problem` and leaves the payload null: a missing or conflicting
    segment, a total length mismatch, invalid chunk framing, a digest mismatch, or a file that
    cannot be fully read. Only segments are shuffled; other records are decoded during the scan.
    """
    ship_library(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}")
    header_ddl = ", ".join(f"{name}: string" for name in _HEADER_FIELDS)
    content_ddl = "payload: binary, digest: string, problem: string"
    schema = f"head struct<{header_ddl}>, block binary, content struct<{content_ddl}>"
    paths = files.load(folder).select("path")
    unsegmented = paths.mapInArrow(partial(_scan_files, segments=False), schema)
    assembled = _reassemble_segments(
        paths.mapInArrow(partial(_scan_files, segments=True), schema)
    )
    decoded = F.arrow_udf(_decode_batch, f"struct<{content_ddl}>")(
        "head", "blocks", "problem"
    )
    return (
        unsegmented.drop("block")
        .unionByName(assembled.select("head", decoded.alias("content")))
        .select(
            "head.record_id",
            "head.record_type",
            F.col("head.page_id").try_cast("long").alias("page_id"),
            "head.url",
            "head.refers_to_record",
            "content.payload",
            F.col("content.digest").alias("payload_digest"),
            "content.problem",
        )
    )


def index_records(records: DataFrame) -> DataFrame:
    """Replace `payload` with its size, `payload_bytes`, and resolve revisits to their responses.

    A revisit gets the response's page id (`refers_to`) and payload size, or a `problem` if no
    response matches.
    """
    payload_size = F.length("payload").cast("long")
    index = materialize(
        records.withColumn("payload_bytes", payload_size).drop("payload")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        index.filter(~is_revisit & F.isnull("problem"))
        .groupBy(F.col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits = index.filter(is_revisit).drop("payload_bytes")
    resolved = lookup_join(
        revisits, responses, ["refers_to_record", "payload_digest"]
    ).withColumn(
        "problem",
        F.coalesce("problem", F.when(F.isnull("payload_bytes"), "missing response")),
    )
    return index.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _build_captures(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Build one row per record to write. `key` is the payload hash used for deduplication."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        "page_id",
        sanitize_utf8("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    should_dedupe = F.length("payload") >= revisit_bytes
    keyed = df.filter(should_dedupe).withColumn("key", F.unhex(F.sha2("payload", 256)))
    responses = keyed.groupBy("key").agg(F.max(F.struct(*df.columns)).alias("last"))
    responses = responses.select("key", "last.*")
    if revisit_bytes:
        responses = responses.unionByName(
            df.filter(~should_dedupe), allowMissingColumns=True
        )
    return responses.withColumn("is_revisit", F.lit(False)).unionByName(
        _find_revisits(keyed).withColumn("is_revisit", F.lit(True)),
        allowMissingColumns=True,
    )


def _find_revisits(keyed: DataFrame) -> DataFrame:
    """Return all but one row per payload. Grouping by input partition keeps each count bounded."""
    page = F.struct("page_id", "url", F.spark_partition_id().alias("origin")).alias(
        "page"
    )
    counts = materialize(
        keyed.select("key", "sha1", page).groupBy("key", "sha1", "page").count()
    )
    duplicate_keys = materialize(
        counts.groupBy("key")
        .agg(F.max("page").alias("last"), F.sum("count").alias("total"))
        .filter(F.col("total") > 1)
    )
    n_revisits = F.col("count").cast("int") - (F.col("page") == F.col("last")).cast(
        "int"
    )
    return (
        lookup_join(counts, duplicate_keys, ["key"], "inner")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), n_revisits)))
        .select(
            "key",
            "page.page_id",
            "page.url",
            "sha1",
            F.col("last.url").alias("response_url"),
        )
    )


def _encode_gzip_members(
    capture: dict, folder: str, record_name: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    response_id = record_id(
        f"{folder}/{capture['key'].hex()}" if capture["key"] else record_name
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        "WARC-Date": f"{layout.date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{encode_base32(bytes.fromhex(capture['sha1']))}",
        "Page-ID": capture["page_id"],
    }
    if capture["is_revisit"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Record-ID": record_id(record_name),
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": response_id,
            "WARC-Refers-To-Target-URI": _target_uri(capture["response_url"]),
        }
        return write_record(fields, b"", layout.segment_bytes)
    fields["Content-Type"] = "application/http; msgtype=response"
    response = build_chunked_response(capture["payload"], layout.chunk_bytes)
    return write_record(fields, response, layout.segment_bytes)


def _target_uri(url: str | None) -> str:
    """Percent-encode invalid URI characters, such as a newline that would end the header field."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _scan_files(
    batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[pa.RecordBatch]:
    """Yield segment records if `segments` is set, otherwise all other records and read errors."""
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        rows, buffered_bytes = [], 0
        with io.BufferedReader(open_file(path), 1 << 20) as stream:
            try:
                records = read_records(
                    gzip.open(stream) if path.endswith(".gz") else stream
                )
                for fields, block in records:
                    if _is_segment(fields) != segments:
                        continue
                    rows.append(_to_stored_row(fields, block))
                    buffered_bytes += len(block) + _RECORD_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _STORED_RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                if not segments:
                    rows.append(
                        {"content": {"problem": f"cannot read all of {path}: {error}"}}
                    )
        yield pa.RecordBatch.from_pylist(rows, _STORED_RECORD_SCHEMA)


def _is_segment(fields: dict[str, str]) -> bool:
    """Return whether the record is a segment with an origin or record id to group by.

    Segments with neither cannot be reassembled, and their null key would skew them into one task.
    """
    has_origin = fields.get(_HEADER_FIELDS["origin_id"]) or fields.get(
        _HEADER_FIELDS["record_id"]
    )
    return _HEADER_FIELDS["segment"] in fields and bool(has_origin)


def _to_stored_row(fields: dict[str, str], block: bytes) -> dict:
    header = {
        column: fields.get(name) or None for column, name in _HEADER_FIELDS.items()
    }
    if _is_segment(fields):
        return {"head": header, "block": block}
    content = (
        {"problem": "segment without origin"}
        if header["segment"]
        else _decode_content(header, block)
    )
    return {"head": header, "content": content}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin record id, deduplicate them and check that they are complete."""
    segment_number = F.col("head.segment").try_cast("int")
    part = F.struct(segment_number.alias("number"), "block")
    grouped = segments.groupBy(
        F.coalesce("head.origin_id", "head.record_id").alias("origin")
    ).agg(
        F.min_by("head", segment_number).alias("head"),
        F.sort_array(F.collect_set(part)).alias("parts"),
        F.max(F.col("head.total_length").try_cast("long")).alias("total_length"),
    )
    contiguous = F.col("parts.number") == F.sequence(F.lit(1), F.size("parts"))
    length = F.aggregate(
        "parts.block", F.lit(0).cast("long"), lambda acc, x: acc + F.length(x)
    )
    problem = F.when(
        ~contiguous | F.isnull("total_length"), "missing or conflicting segment"
    ).when(length != F.col("total_length"), "wrong total length")
    return grouped.select(
        F.col("head").withField("record_id", F.col("origin")).alias("head"),
        F.col("parts.block").alias("blocks"),
        problem.alias("problem"),
    )


def _decode_batch(heads: pa.Array, blocks: pa.Array, problems: pa.Array) -> pa.Array:
    contents = [
        (
            {"problem": problem}
            if problem
            else _decode_content(header, b"".join(parts.as_py()))
        )
        for header, parts, problem in zip(
            heads.to_pylist(), blocks, problems.to_pylist()
        )
    ]
    return pa.array(contents, _CONTENT_TYPE)


def _decode_content(header: dict, block: bytes) -> dict:
    declared_digest = _SHA1.fullmatch(header["stated_digest"] or "")
    if header["record_type"] == "revisit":
        return {"digest": declared_digest and declared_digest[1].upper()}
    try:
        is_http = (header["content_type"] or "").startswith("application/http")
        payload = extract_response_payload(block) if is_http else block
    except MalformedRecordError as error:
        return {"problem": str(error)}
    digest = encode_base32(sha1(payload).digest())
    if declared_digest and declared_digest[1].upper() != digest:
        return {"problem": "wrong payload digest"}
    return {"payload": payload, "digest": digest}
