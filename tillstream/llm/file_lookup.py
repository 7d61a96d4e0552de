"""Join sparse per-document results back to the corpus without shuffling its text.

A regular join would shuffle every document to match a few lookup rows. Instead, the lookup table is
partitioned by source file, and each task that rereads a file loads only that file's entries.
"""

from contextlib import suppress
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shipping import ship_library
from tillstream.llm.task_files import is_supported_uri, read_parquet
from tillstream.operators.joins import lookup_join
from tillstream.storage.files import FileSystemClient
from tillstream.storage.workspace import new_scratch_path

# The maximum lookup rows a task loads for one source file, and the target rows per partition.
_MOST_PER_FILE = 2_000_000
_ROWS_PER_FOLDER = 200_000
_ROW_WISE_PLAN_NODES = ("Filter", "Project", "SubqueryAlias")


def source_file_hash(docs: DataFrame) -> Column:
    """Return `origin`: a hash of each row's source file path, or 0 if it is not reliably known."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in _ROW_WISE_PLAN_NODES:
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation":
        with suppress(AnalysisException):
            return F.xxhash64(docs.metadataColumn("_metadata")["file_path"]).alias(
                "origin"
            )
    return F.lit(0).cast("long").alias("origin")


def with_file_lookup(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add the integer `finding` column from a materialized table, matching on `origin` and `key`.

    Unmatched rows get null. Falls back to an equivalent regular join if one origin has too many
    lookup rows to fit in task memory, or if tasks cannot read the shared directory.
    """
    folder = new_scratch_path(rows.sparkSession)
    fs = FileSystemClient(rows.sparkSession, folder)
    folder = fs.qualified(folder)
    total_rows, max_file_rows = (
        lookup_df.groupBy("origin").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total_rows or max_file_rows > _MOST_PER_FILE or not is_supported_uri(folder):
        return lookup_join(rows, lookup_df, ["origin", "key"])

    n_partitions = total_rows // _ROWS_PER_FOLDER + 1
    partitioned_df = lookup_df.withColumn(
        "part", F.pmod("origin", F.lit(n_partitions))
    ).repartition("part")
    partitioned_df.sortWithinPartitions("part", "origin").write.partitionBy(
        "part"
    ).parquet(folder)
    written_partitions = frozenset(fs.numbers(folder, "part="))
    ship_library(rows.sparkSession)

    @F.arrow_udf("long")
    def look_up(origins: pa.Array, keys: pa.Array) -> pa.Array:
        result = pa.nulls(len(keys), pa.int64())
        for origin in origins.unique().to_pylist():
            if origin % n_partitions in written_partitions:
                file_entries = _read_findings(
                    f"{folder}/part={origin % n_partitions}", origin
                )
                values = (
                    file_entries["finding"]
                    .take(pc.index_in(keys, file_entries["key"]))
                    .combine_chunks()
                )
                result = pc.if_else(pc.equal(origins, origin), values, result)
        return result

    # Mark the UDF nondeterministic. Otherwise a filter on `finding` would evaluate it again, in a
    # second Python worker per task.
    return rows.withColumn("finding", look_up.asNondeterministic()("origin", "key"))


@lru_cache(maxsize=2)
def _read_findings(folder: str, origin: int) -> pa.Table:
    return read_parquet(folder, pc.field("origin") == origin)
