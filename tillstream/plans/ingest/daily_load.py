"""Daily batch job that loads each day's landed orders into a deduplicated order history."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.times import DAY, business_date
from tillstream.plans.messages import get_first_orders, build_order_value_columns
from tillstream.schemas import (
    DATE,
    DELIVERY,
    TIMESTAMP,
    LONG,
    MONEY,
    MONEY_SUM,
    ORDER_SCHEMA,
    STRING,
    struct,
)
from tillstream.settings import BUSINESS_TIMEZONE
from tillstream.sources.archive import Archive
from tillstream.storage.tables import BatchTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.first_seen import FirstSeenDeduplicator
from tillstream.streaming.jobs import CallbackJob

ORDER_HISTORY_SCHEMA = struct(
    order_id=STRING,
    store_id=STRING,
    order_ts=TIMESTAMP,
    order_total=MONEY,
    order_date=DATE,
    load_date=DATE,
    revenue=MONEY_SUM,
    units_sold=LONG,
)


class OrderHistory:
    """The `order_history` table, partitioned by order date, and its quarantine table.

    Loaded order ids are tracked in keyed state, so a load neither reads nor shuffles the history.
    """

    def __init__(self, workspace: Workspace):
        self.table = BatchTable(
            workspace, "order_history", ORDER_HISTORY_SCHEMA, ["order_date"]
        )
        self.quarantine = BatchTable(
            workspace, "quarantine/order_history", struct(ORDER_SCHEMA, DELIVERY)
        )
        self._new_ids = FirstSeenDeduplicator(
            workspace,
            "order_history",
            ORDER_HISTORY_SCHEMA,
            ["order_id"],
            lambda rows: CallbackJob(
                workspace, "order_history", rows, self.table.write
            ),
        )

    def load_day(self, order_rows: DataFrame, day: date) -> None:
        """Append the new orders that landed on the given business day.

        Late-arriving orders go to the partition for their original order date. Ids already in the
        history are skipped, so reloading a day is idempotent.
        """
        landed_at = F.col("landed_at")
        landed_on_day = (landed_at >= _get_business_day_start(day)) & (
            landed_at < _get_business_day_start(day + DAY)
        )
        rows = order_rows.filter(landed_on_day)

        invalid_rows = rows.filter(~all_not_null("order_id", "order_ts"))
        quarantined_rows = self.quarantine.read().filter(landed_on_day)
        self.quarantine.write(
            invalid_rows.join(quarantined_rows, ["file_name", "line_no"], "anti")
        )

        orders = get_first_orders(
            rows, "store_id", "order_total", *build_order_value_columns()
        )
        date_columns = {
            "order_date": business_date("order_ts"),
            "load_date": F.lit(day),
        }
        self._new_ids.offer(orders.withColumns(date_columns))
        self._new_ids.admit()


def _get_business_day_start(day: date) -> Column:
    return F.to_utc_timestamp(
        F.lit(datetime.combine(day, time(), UTC)), BUSINESS_TIMEZONE
    )


def daily_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day with landed rows in chronological order and return the order history."""
    archive = Archive(spark, data_dir)
    rows = archive.read("order_events")
    history = OrderHistory(archive.workspace("order_events"))
    for day in sorted(rows.agg(F.collect_set(business_date("landed_at"))).first()[0]):
        history.load_day(rows, day)
    return history.table.read()
