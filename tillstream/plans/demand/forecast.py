"""Forecast each menu item's unit sales for the next 10 minutes.

Per-item sales in a single window are noisy, but total menu sales closely follow meal times. Most
features are therefore the item's share of the past day's sales multiplied by an estimate of total
demand. A single linear model, shared by all items, learns the feature weights.
"""

import logging
from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import floor_div
from tillstream.functions.times import DAY, bucket_start_from_index
from tillstream.plans.demand.items import DEMAND_WINDOW, sum_units_per_window
from tillstream.schemas import DOUBLE, struct
from tillstream.sources.archive import Archive
from tillstream.storage.journal import Journal
from tillstream.storage.models import ModelStore
from tillstream.storage.workspace import Workspace, materialize

logger = logging.getLogger(__name__)

METRICS_SCHEMA = struct(model_squared_error=DOUBLE, mean_squared_error=DOUBLE)

_WINDOWS_PER_DAY = DAY // DEMAND_WINDOW
_FEATURE_COLUMNS = (
    "own_last",
    "own_recent",
    "own_daily",
    "menu_last",
    "menu_recent",
    "menu_yesterday",
)

# Use yesterday's demand only if it is at least this fraction of today's recent demand.
_COMPARABLE_SHARE = 0.4


def get_window_number(timestamp: datetime) -> int:
    """Return the number of the demand window that contains `timestamp`."""
    return (timestamp - datetime.fromtimestamp(0, UTC)) // DEMAND_WINDOW


def build_demand_features(
    sales: DataFrame, menu_items: DataFrame, forecast_windows: range
) -> DataFrame:
    """Return `units_sold` per item and window, with features computed from earlier windows only.

    The rows cover `forecast_windows`, each day with sales and the day after it. Sales and features
    are zero everywhere else, so an outlier timestamp adds two days of rows rather than decades.
    """
    day = floor_div("window_no", _WINDOWS_PER_DAY)
    active_days = sales.select(F.explode(F.array(day, day + 1)).alias("day")).agg(
        F.collect_set("day")
    )
    forecast_days = F.sequence(
        F.lit(forecast_windows[0] // _WINDOWS_PER_DAY),
        F.lit(forecast_windows[-1] // _WINDOWS_PER_DAY),
    )
    first_window_no = F.col("day") * _WINDOWS_PER_DAY
    series = (
        menu_items.select(
            "item_id", F.array_union(active_days.scalar(), forecast_days).alias("days")
        )
        .select("item_id", F.explode("days").alias("day"))
        .select(
            "item_id",
            F.explode(
                F.sequence(first_window_no, first_window_no + _WINDOWS_PER_DAY - 1)
            ).alias("window_no"),
        )
        .filter(F.col("window_no") < forecast_windows.stop)
        .join(sales, ["item_id", "window_no"], "left")
        .fillna({"units_sold": 0})
        .withColumn(
            "menu_units", F.sum("units_sold").over(Window.partitionBy("window_no"))
        )
    )

    def cumulative_sum(column: str, lag: int) -> Column:
        item_window = Window.partitionBy("item_id").orderBy("window_no")
        frame = item_window.rangeBetween(Window.unboundedPreceding, -lag)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
    def rolling_mean(column: str, max_lag: int, min_lag: int) -> Column:
        total = cumulative_sum(column, min_lag) - cumulative_sum(column, max_lag + 1)
        return total / (max_lag - min_lag + 1)

    item_daily_mean = rolling_mean("units_sold", _WINDOWS_PER_DAY, 1)
    item_share = F.coalesce(
        F.try_divide(item_daily_mean, rolling_mean("menu_units", _WINDOWS_PER_DAY, 1)),
        F.lit(0.0),
    )
    recent_demand = rolling_mean("menu_units", 3, 1)
    is_comparable = (
        rolling_mean("menu_units", _WINDOWS_PER_DAY + 3, _WINDOWS_PER_DAY + 1)
        >= recent_demand * _COMPARABLE_SHARE
    )
    yesterday_demand = F.when(
        is_comparable,
        rolling_mean("menu_units", _WINDOWS_PER_DAY + 2, _WINDOWS_PER_DAY - 2),
    ).otherwise(recent_demand)
    return series.select(
        "item_id",
        "window_no",
        "units_sold",
        rolling_mean("units_sold", 1, 1).alias("own_last"),
        rolling_mean("units_sold", 6, 1).alias("own_recent"),
        item_daily_mean.alias("own_daily"),
        (item_share * rolling_mean("menu_units", 1, 1)).alias("menu_last"),
        (item_share * recent_demand).alias("menu_recent"),
        (item_share * yesterday_demand).alias("menu_yesterday"),
    )


class DemandModel:
    """A linear regression stored under `models/item_demand`. Each training run adds a version."""

    def __init__(self, workspace: Workspace):
        self._store = ModelStore(workspace, "item_demand")
        self.quality = Journal(workspace, "item_demand_quality", METRICS_SCHEMA)

    def train(self, features: DataFrame) -> None:
        """Fit the model on the output of `build_demand_features` and save it."""
        # Two synthetic constant-demand rows let the fit succeed even when there are no sales.
        synthetic_rows = features.sparkSession.range(2, numPartitions=1).select(
            *(F.col("id").alias(name) for name in ("units_sold", *_FEATURE_COLUMNS))
        )
        # The variance of a count grows with its mean, so down-weight high-demand windows.
        weight = 1 / (1 + F.greatest(*(F.abs(name) for name in _FEATURE_COLUMNS)))
        training_rows = (
            features.select(*synthetic_rows.columns)
            .unionByName(synthetic_rows)
            .withColumn("weight", weight)
        )
        assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
        regression = LinearRegression(
            labelCol="units_sold",
            weightCol="weight",
            fitIntercept=False,
            regParam=1e-3,
            solver="normal",
        )
        self._store.save(Pipeline(stages=[assembler, regression]).fit(training_rows))

    def forecast(self, features: DataFrame) -> DataFrame:
        """Add `expected_units` as predicted by the saved model."""
        expected_units = F.greatest("prediction", F.lit(0.0)).alias("expected_units")
        return (
            self._store.load()
            .transform(features)
            .select(*features.columns, expected_units)
        )

    def assess(self, predictions: DataFrame) -> dict:
        """Record and return the sum of squared errors for the model and a baseline.

        The baseline is each item's mean over the day before the forecast period.
        """
        baseline = F.first("own_daily").over(
            Window.partitionBy("item_id").orderBy("window_no")
        )
        errors = predictions.select(
            (F.col("expected_units") - F.col("units_sold")).alias("model"),
            (baseline - F.col("units_sold")).alias("mean"),
        )
        squared_error_sums = (
            F.sum(F.col(name) ** 2).alias(f"{name}_squared_error")
            for name in errors.columns
        )
        metrics = errors.agg(*squared_error_sums).first().asDict()
        self.quality.write(metrics)
        logger.info("item demand model: %s", metrics)
        return metrics


def item_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 14, 8, tzinfo=UTC),
    windows: int = 48,
) -> DataFrame:
    """Train on the windows before `cutoff`, then forecast the following windows one step ahead."""
    archive = Archive(spark, data_dir)
    forecast_windows = range(
        get_window_number(cutoff), get_window_number(cutoff) + windows
    )
    sales = materialize(sum_units_per_window(archive.read("order_events")))
    features = materialize(
        build_demand_features(sales, archive.read("menu_items"), forecast_windows)
    )
    model = DemandModel(archive.workspace())
    model.train(features.filter(F.col("window_no") < forecast_windows.start))
    predictions = model.forecast(
        features.filter(F.col("window_no") >= forecast_windows.start)
    )
    model.assess(predictions)
    return predictions.select(
        "item_id",
        bucket_start_from_index("window_no", DEMAND_WINDOW).alias("window_start"),
        "units_sold",
        "expected_units",
    )
