"""Tests for the unpaid-risk and demand models, using synthetic data with known patterns."""

import random
from math import pi, sin

import pytest
from pyspark.sql import functions as F

from tests.messages import order, payment, values
from tillstream.plans.demand.forecast import DemandModel, build_demand_features
from tillstream.plans.payments.risk import UnpaidRiskModel, build_labelled_orders
from tillstream.storage.workspace import materialize

WINDOWS_PER_DAY = 144


def test_risk_model_learns_high_risk_payment_method(workspace, orders, payments):
    rng = random.Random(1)
    unpaid_rates = {"CASH": 0.7, "CARD": 0.05, None: 0.2}
    order_rows = [
        order(
            f"QO-{i}",
            "10:00" if i < 1200 else "12:00",
            price=rng.choice([-5, 0, 100, 900]),
            payment_method=rng.choice(list(unpaid_rates)),
            store_id=rng.choice([None, "OUT-001", f"OUT-{i}"]),
        )
        for i in range(1600)
    ]
    paid_orders = (
        row for row in order_rows if rng.random() > unpaid_rates[row["payment_method"]]
    )
    orders.deliver(*order_rows)
    payments.deliver(
        *(payment(row["order_id"], f"{row['order_ts']:%H}:05") for row in paid_orders)
    )
    payments.deliver(payment("LATER", "13:00"))
    labelled_df = materialize(build_labelled_orders(orders.read(), payments.read()))
    is_train = F.col("order_ts") == order_rows[0]["order_ts"]

    UnpaidRiskModel(workspace).train(labelled_df.filter(is_train))
    saved_model = UnpaidRiskModel(workspace)
    metrics = saved_model.assess(saved_model.score(labelled_df.filter(~is_train)))

    assert metrics["held_out_orders"] == 400 and metrics["roc_auc"] > 0.75


def test_scoring_requires_saved_model(workspace, orders):
    with pytest.raises(FileNotFoundError):
        UnpaidRiskModel(workspace).score(orders.read())


@pytest.fixture
def inputs_from(spark):
    """Return a feature builder for two days of meal peaks; `surge` adds units to the last window."""

    def build_features(surge: int = 0):
        rng = random.Random(2)
        last_window = 2 * WINDOWS_PER_DAY - 1
        sales = [
            (item_id, window_no, units + (surge if window_no == last_window else 0))
            for item_id, base_demand in (
                ("MNU-1", 40),
                ("MNU-2", 10),
                ("not on the menu", 5),
            )
            for window_no in (-100_000, *range(last_window + 1))
            if (
                units := round(
                    base_demand * (1 + sin(window_no * pi / 36)) + rng.gauss(0, 2)
                )
            )
        ]
        return materialize(
            build_demand_features(
                spark.createDataFrame(
                    sales, "item_id string, window_no long, units_sold long"
                ),
                spark.createDataFrame(
                    [("MNU-1",), ("MNU-2",), ("never sold",)], "item_id string"
                ),
                range(last_window - 47, last_window + 1),
            )
        )

    return build_features


def test_forecast_captures_meal_peaks(workspace, inputs_from):
    features_df = inputs_from()
    is_holdout = F.col("window_no") >= 2 * WINDOWS_PER_DAY - 48
    DemandModel(workspace).train(features_df.filter(~is_holdout))
    saved_model = DemandModel(workspace)
    metrics = saved_model.assess(saved_model.forecast(features_df.filter(is_holdout)))
    assert metrics["model_squared_error"] < 0.1 * metrics["mean_squared_error"]


def test_demand_features_have_no_target_leakage(inputs_from):
    baseline_df = inputs_from()
    surge_df = inputs_from(surge=1000)
    assert values(baseline_df, "units_sold") != values(surge_df, "units_sold")
    assert values(baseline_df.drop("units_sold")) == values(surge_df.drop("units_sold"))
