"""Load and update the `dim_stores` and `dim_menu_items` dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.schemas import (
    TIMESTAMP,
    LONG,
    MENU_ITEM_SCHEMA,
    STORE_SCHEMA,
    STORE_CHANGE_SCHEMA,
)
from tillstream.sources.archive import Archive
from tillstream.storage.tables import SnapshotTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import ForeachBatchJob
from tillstream.streaming.passes import run_passes

# Input files follow RFC 4180. An empty field is null, and `""` is an empty string.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    # The default nullValue would also parse `""` as null.
    "nullValue": "\0",
}


class Dimensions:
    """A workspace's store and menu dimensions. Each write atomically publishes a new snapshot."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.stores = SnapshotTable(workspace, "dim_stores", STORE_CHANGE_SCHEMA)
        self.menu_items = SnapshotTable(workspace, "dim_menu_items", MENU_ITEM_SCHEMA)

    def load_csv(self, stores_path: str, menu_items_path: str) -> None:
        """Overwrite both tables from CSV files, failing on an invalid header or value."""
        self.replace_stores(self._read_csv(stores_path, STORE_SCHEMA))
        self.replace_menu_items(self._read_csv(menu_items_path, MENU_ITEM_SCHEMA))

    def replace_stores(self, stores_df: DataFrame) -> None:
        """Overwrite the store dimension and reset its change metadata to null."""
        change_cols = {
            "change_id": F.lit(None).cast(LONG),
            "changed_at": F.lit(None).cast(TIMESTAMP),
        }
        self.stores.write(stores_df.withColumns(change_cols))

    def replace_menu_items(self, menu_items_df: DataFrame) -> None:
        """Overwrite the menu item dimension."""
        self.menu_items.write(menu_items_df)

    def merge_store_changes(self, changes_df: DataFrame) -> None:
        """Upsert changes into the store dimension.

        Only the latest change per store is kept, so stale or duplicate changes have no effect.
        """
        latest = F.max(F.struct("changed_at", "change_id", "city", "region")).alias(
            "latest"
        )
        merged_df = (
            self.stores.read().unionByName(changes_df).groupBy("store_id").agg(latest)
        )
        self.stores.write(merged_df.select("store_id", "latest.*"))

    def members(self) -> DataFrame:
        """Return the union of both tables, with a `dimension` column identifying the source."""
        stores_df = self.stores.read().select(
            F.lit("stores").alias("dimension"),
            F.col("store_id").alias("member_id"),
            "city",
            "region",
        )
        menu_items_df = self.menu_items.read().select(
            F.lit("menu_items").alias("dimension"),
            F.col("item_id").alias("member_id"),
            "item_name",
            "category",
            "price",
        )
        return stores_df.unionByName(menu_items_df, allowMissingColumns=True)

    def _read_csv(self, path: str, schema: StructType) -> DataFrame:
        return self.workspace.spark.read.options(
            **CSV_DIALECT, **_CSV_READ_OPTIONS
        ).csv(path, schema)


class StoreChangeJob(ForeachBatchJob):
    """Upserts a stream of store changes into `dim_stores`."""

    def __init__(self, dimensions: Dimensions, changes_df: DataFrame):
        super().__init__(dimensions.workspace, "store_changes", changes_df)
        self._dimensions = dimensions

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._dimensions.merge_store_changes(batch_df)


def dim_stores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert all store changes and return the resulting dimension.

    A change overwrites both city and region, even with null. Stores are never deleted.
    """
    archive = Archive(spark, data_dir)
    dimensions = Dimensions(archive.workspace("stores", "store_changes"))
    dimensions.replace_stores(archive.read("stores"))
    with archive.replay("store_changes", arrival="changed_at") as change_feed:
        run_passes(change_feed, StoreChangeJob(dimensions, change_feed.stream()))
    return dimensions.stores.read()
