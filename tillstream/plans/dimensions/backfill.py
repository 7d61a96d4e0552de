"""Backfill order lines that were enriched from a stale store dimension."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, micros
from tillstream.operators.as_of import join_as_of_backward
from tillstream.operators.joins import lookup_join
from tillstream.plans.messages import explode_order_lines
from tillstream.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    MONEY_SUM,
    STORE_SCHEMA,
    STRING,
    struct,
)
from tillstream.sources.archive import Archive
from tillstream.storage.tables import KeyedTable, SnapshotTable
from tillstream.storage.workspace import Workspace, materialize

_LINE_KEY_SCHEMA = struct(file_name=STRING, line_no=LONG, item_no=INT)
_LINE_SCHEMA = struct(
    _LINE_KEY_SCHEMA,
    order_id=STRING,
    store_id=STRING,
    order_ts=TIMESTAMP,
    line_amount=MONEY_SUM,
)
_LABELS_SCHEMA = struct(
    old_city=STRING, old_region=STRING, change_id=LONG, city=STRING, region=STRING
)
_STORE_VERSION_SCHEMA = struct(
    STORE_SCHEMA, change_id=LONG, since=TIMESTAMP, until=TIMESTAMP
)
_MIN_EPOCH_MICROS = -(2**62)


def build_store_versions(stores: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 store versions valid over [`since`, `until`); null means unbounded.

    Among changes with the same timestamp, the highest `change_id` is kept. A store missing from
    `stores` was registered after it opened, so its first version also covers all earlier times.
    """
    store_window = Window.partitionBy("store_id").orderBy("changed_at")
    is_backdated = F.isnull("listed") & (F.row_number().over(store_window) == 1)
    return (
        changes.groupBy("store_id", "changed_at")
        .agg(F.max(F.struct("change_id", "city", "region")).alias("version"))
        .join(
            stores.select("store_id", F.lit(True).alias("listed")), "store_id", "left"
        )
        .select(
            "store_id",
            "version.*",
            F.when(~is_backdated, F.col("changed_at")).alias("since"),
            F.lead("changed_at").over(store_window).alias("until"),
        )
    )


class StoreLocationBackfill:
    """Maintains order lines with both their original and corrected store city and region."""

    def __init__(self, workspace: Workspace):
        self.table = KeyedTable(
            workspace,
            "located_lines",
            struct(_LINE_SCHEMA, _LABELS_SCHEMA),
            _LINE_KEY_SCHEMA.names,
        )
        self.store_history = SnapshotTable(
            workspace, "store_history", _STORE_VERSION_SCHEMA
        )

    def add(self, order_rows: DataFrame, stores: DataFrame) -> None:
        """Write order lines enriched from the given `stores` snapshot."""
        lines = explode_order_lines(
            order_rows, "file_name", "line_no", "order_id", "store_id", "order_ts"
        )
        audit_columns = {"old_city": F.col("city"), "old_region": F.col("region")}
        audit_columns["change_id"] = F.lit(None).cast(LONG)
        self.table.write(
            lookup_join(lines, stores, ["store_id"]).withColumns(audit_columns)
        )

    def repair(self, stores: DataFrame, changes: DataFrame) -> None:
        """Update each line with the store version in effect at order time.

        Only changed lines are upserted, in a single atomic batch. Lines with no matching version
        are left unchanged.
        """
        self.store_history.write(build_store_versions(stores, changes))
        version = F.struct("change_id", "city", "region").alias("version")
        lines_with_versions = join_as_of_backward(
            self.table.history(),
            self.store_history.read().select("store_id", "since", version),
            F.unix_micros("order_ts"),
            F.coalesce(F.unix_micros("since"), F.lit(_MIN_EPOCH_MICROS)),
            micros(DAY),
            ["store_id"],
        )
        is_stale = F.isnotnull("version") & _differs_from("version.")
        stale_lines = materialize(self.table.read_where(is_stale, lines_with_versions))
        if not stale_lines.isEmpty():
            self.table.write(
                stale_lines.drop("change_id", "city", "region").select("*", "version.*")
            )

    def changed(self) -> DataFrame:
        """Return the lines whose city or region differs from its original value."""
        return self.table.read_where(_differs_from("old_"))


def _differs_from(prefix: str) -> Column:
    return ~(
        F.equal_null("city", f"{prefix}city")
        & F.equal_null("region", f"{prefix}region")
    )


def enriched_lines_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill order lines from the store history and return those whose city or region changed."""
    archive = Archive(spark, data_dir)
    backfill = StoreLocationBackfill(archive.workspace())
    backfill.add(archive.read("order_events"), archive.read("stores"))
    backfill.repair(archive.read("stores"), archive.read("store_changes"))
    return backfill.changed()
