"""Predict which orders will go unpaid, so they can be monitored as soon as they are placed.

The features are few and coarse, so many orders share the same values. Training counts the orders
per combination in a single scan, then fits on those weighted rows. This gives the same model as
fitting on every order, at a cost per iteration that does not grow with the history.
"""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import sum_count
from tillstream.plans.messages import get_first_orders, filter_successful_payments
from tillstream.plans.payments.history import is_paid_within, with_first_payment
from tillstream.schemas import DOUBLE, LONG, struct
from tillstream.settings import PAYMENT_TIMEOUT
from tillstream.sources.archive import Archive
from tillstream.storage.journal import Journal
from tillstream.storage.models import ModelStore
from tillstream.storage.workspace import Workspace, materialize

logger = logging.getLogger(__name__)

METRICS_SCHEMA = struct(held_out_orders=LONG, unpaid_orders=LONG, roc_auc=DOUBLE)

_FEATURE_COLUMNS = ("store_id", "channel", "payment_method", "size")
_HASH_BUCKETS = 2**13

# The `size` feature is log(order_total / this value). A missing total is treated as this value.
_TYPICAL_ORDER_VALUE = 500.0

# L2 regularization strength, in orders. It shrinks rarely seen stores towards the average.
_PRIOR_ORDERS = 10.0
_MIN_PROBABILITY = 1e-6


def build_labelled_orders(
    order_events: DataFrame, payments: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return each order's features, taken only from its own message, and its `unpaid` label."""
    size_bucket = F.round(F.log(F.col("order_total") / _TYPICAL_ORDER_VALUE) * 4) / 4
    orders = get_first_orders(
        order_events, "store_id", "channel", "payment_method", size_bucket.alias("size")
    )
    max_payment_ts = (
        filter_successful_payments(payments).agg(F.max("payment_ts")).scalar()
    )
    return with_first_payment(orders, payments).select(
        *orders.columns,
        (~is_paid_within(timeout)).cast("double").alias("unpaid"),
        (F.col("order_ts") + timeout < max_payment_ts).alias("decided"),
    )


class UnpaidRiskModel:
    """A logistic regression stored under `models/unpaid_risk`. Each training run adds a version."""

    def __init__(self, workspace: Workspace):
        self._store = ModelStore(workspace, "unpaid_risk")
        self.quality = Journal(workspace, "unpaid_risk_quality", METRICS_SCHEMA)

    def train(self, orders: DataFrame) -> None:
        """Fit the model on the output of `build_labelled_orders` and save it."""
        # Add a paid and an unpaid order with null features so fitting works on single-class data.
        prior = orders.sparkSession.range(2, numPartitions=1).select(
            F.col("id").cast("double").alias("unpaid"), F.lit(1).alias("orders")
        )
        counts = orders.groupBy(*_FEATURE_COLUMNS, "unpaid").agg(
            F.count("*").alias("orders")
        )
        weighted_samples = materialize(
            counts.unionByName(prior, allowMissingColumns=True)
        )
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_HASH_BUCKETS
        )
        regression = LogisticRegression(
            labelCol="unpaid",
            weightCol="orders",
            regParam=_PRIOR_ORDERS / weighted_samples.agg(F.sum("orders")).first()[0],
            standardization=False,
            tol=1e-4,
        )
        self._store.save(Pipeline(stages=[hasher, regression]).fit(weighted_samples))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `unpaid_probability` with the saved model. Null or unseen features have no effect."""
        probability = vector_to_array("probability")[1]
        clipped_probability = F.least(
            F.greatest(probability, F.lit(_MIN_PROBABILITY)),
            F.lit(1 - _MIN_PROBABILITY),
        )
        scored = self._store.load().transform(orders)
        return scored.select(
            *orders.columns, clipped_probability.alias("unpaid_probability")
        )

    def assess(self, scored: DataFrame) -> dict:
        """Record and return evaluation metrics for scored orders whose outcome is known."""
        outcomes = materialize(
            scored.filter("decided")
            .groupBy("unpaid_probability", "unpaid")
            .agg(F.count("*").alias("orders"))
        )
        total_count, unpaid_count = outcomes.agg(
            sum_count("orders"), sum_count("orders", F.col("unpaid") == 1)
        ).first()
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="unpaid_probability", labelCol="unpaid", weightCol="orders"
        )
        metrics = {
            "held_out_orders": total_count,
            "unpaid_orders": unpaid_count,
            "roc_auc": (
                evaluator.evaluate(outcomes) if 0 < unpaid_count < total_count else None
            ),
        }
        self.quality.write(metrics)
        logger.info("unpaid risk model: %s", metrics)
        return metrics


def unpaid_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 14, 8, tzinfo=UTC),
) -> DataFrame:
    """Train on orders whose deadline is before `cutoff`, and score those placed at or after it."""
    archive = Archive(spark, data_dir)
    orders = materialize(
        build_labelled_orders(
            archive.read("order_events"), archive.read("payment_events")
        )
    )
    model = UnpaidRiskModel(archive.workspace())
    model.train(orders.filter(F.col("order_ts") < cutoff - PAYMENT_TIMEOUT))
    scored = model.score(orders.filter(F.col("order_ts") >= cutoff))
    model.assess(scored)
    return scored.select("order_id", "store_id", "order_ts", "unpaid_probability")
