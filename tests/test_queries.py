"""Test each named query against its reference SQL or the invariants its result must satisfy."""

import os
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from math import ceil, floor, isfinite

import pyarrow as pa
import pytest

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql, fetch
from tillstream.queries import QUERIES, load_sql_statements

SQL_STATEMENTS = load_sql_statements()
TABLE_SETS = ("recorded", "awkward", "empty")

# Small queries mostly wait on sequential Spark jobs, so run several concurrently.
_MAX_CONCURRENT_QUERIES = min(6, os.cpu_count())

_tested_queries = set()


@dataclass(frozen=True)
class QueryOutcome:
    """A query result and the location of its input tables."""

    name: str
    data_dir: str
    table: pa.Table

    @property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()

    def fetch(self, sql: str) -> list[dict]:
        """Run SQL against the input tables, with the query result registered as `result`."""
        return fetch(sql, self.data_dir, result=self.table)

    def assert_matches(self, sql: str) -> None:
        assert_matches_sql(self.table, sql, self.data_dir)


def parametrize_queries(*names: str, on: tuple[str, ...] = TABLE_SETS):
    """Parametrize the `outcome` fixture with each combination of query and table set."""
    _tested_queries.update(names)
    cases = [(name, table_set) for name in names for table_set in on]
    return pytest.mark.parametrize("outcome", cases, indirect=True, ids="-".join)


@pytest.fixture(scope="module")
def outcomes(
    request, spark, data_root, recorded_dir, tmp_path_factory
) -> Iterator[dict]:
    """Submit each distinct query case needed by the selected tests and yield the futures."""
    data_dirs = {
        "recorded": recorded_dir,
        "larger": os.path.join(data_root, "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def run_query(name: str, table_set: str) -> QueryOutcome:
        return QueryOutcome(
            name,
            data_dirs[table_set],
            QUERIES[name](spark, data_dirs[table_set]).toArrow(),
        )

    query_tests = (
        item for item in request.session.items if "outcome" in item.fixturenames
    )
    cases = dict.fromkeys(item.callspec.params["outcome"] for item in query_tests)
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, outcomes: dict[tuple, Future]) -> QueryOutcome:
    return outcomes[request.param].result()


@parametrize_queries(*sorted(QUERIES.keys() & SQL_STATEMENTS.keys()))
def test_result_matches_reference_sql(outcome):
    outcome.assert_matches(SQL_STATEMENTS[outcome.name])


def assert_quantiles(outcome: QueryOutcome, sorted_sql: str, *keys: str) -> None:
    """Assert that exact columns match and approximate quantiles are within the rank tolerance."""
    outcome.assert_matches(f"SELECT * EXCLUDE (sorted_ms) FROM ({sorted_sql})")
    groups = {tuple(row[key] for key in keys): row for row in outcome.fetch(sorted_sql)}
    for row in outcome.rows:
        values = groups[tuple(row[key] for key in keys)]["sorted_ms"]
        tolerance = 0.005 * len(values) + 1
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            rank = quantile * len(values)
            assert (
                row[column]
                in values[max(ceil(rank - tolerance), 1) - 1 : floor(rank + tolerance)]
            )
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]


@parametrize_queries("lateness_percentiles")
def test_landing_lag_quantiles_are_within_rank_tolerance(outcome):
    assert_quantiles(
        outcome, SQL_STATEMENTS["sorted_landing_lags"], "channel", "hour_start"
    )


@parametrize_queries("payment_delay_percentiles")
def test_payment_delay_quantiles_are_within_rank_tolerance(outcome):
    assert_quantiles(
        outcome, SQL_STATEMENTS["sorted_payment_delays"], "channel", "payment_method"
    )


@parametrize_queries("hop_latency_percentiles")
def test_hop_latency_quantiles_are_within_rank_tolerance(outcome):
    sorted_hops_sql = f"""
        SELECT replace(name, '_ms', '') AS hop, count(*) AS order_count, min(value) AS min_ms,
            max(value) AS max_ms, list(value ORDER BY value) AS sorted_ms
        FROM (UNPIVOT ({SQL_STATEMENTS["hop_latency"]}) ON COLUMNS('_ms$')) GROUP BY hop
    """
    assert_quantiles(outcome, sorted_hops_sql, "hop")


@parametrize_queries("approx_orders_per_category", on=(*TABLE_SETS, "larger"))
def test_approx_distinct_order_counts_are_within_tolerance(outcome):
    exact_sql = SQL_STATEMENTS["exact_orders_per_category"]
    outcome.assert_matches(f"SELECT * EXCLUDE (exact_orders) FROM ({exact_sql})")
    exact_by_key = {
        (row["category"], row["hour_start"]): row for row in outcome.fetch(exact_sql)
    }
    pairs = [
        (
            row["approx_orders"],
            exact_by_key[row["category"], row["hour_start"]]["exact_orders"],
        )
        for row in outcome.rows
    ]
    assert all(abs(estimate - exact) <= 0.15 * exact + 3 for estimate, exact in pairs)
    num_within_tolerance = sum(
        abs(estimate - exact) <= 0.05 * exact + 2 for estimate, exact in pairs
    )
    assert num_within_tolerance >= 0.95 * len(pairs)


@parametrize_queries("silver_orders_dedup")
def test_deduplicated_orders_match_source_rows(outcome):
    assert not outcome.fetch("""
        FROM result EXCEPT
        SELECT order_id, time_bucket(INTERVAL 8 HOUR, landed_at), order_ts, store_id, order_total,
            file_name
        FROM order_events
    """)


@parametrize_queries("dedup_key_and_time")
def test_deduplicated_events_match_rows_in_their_source_batch(outcome):
    assert not outcome.fetch("""
        SELECT * REPLACE (strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time) FROM result
        EXCEPT SELECT order_id, event_time, batch_no, amount, scenario FROM lab_orders
    """)


@parametrize_queries("lab_pass_report")
def test_drop_count_is_nonzero_iff_pass_has_late_rows(outcome):
    for report in outcome.fetch("""
        WITH passes AS (SELECT *, lag(cutoff) OVER (ORDER BY batch_no) AS entering FROM result),
        timed AS (
            SELECT batch_no, timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS time
            FROM lab_orders WHERE length(event_time) = 19
        )
        SELECT dropped_reported, count(*) FILTER (
            time_bucket(INTERVAL 10 MINUTE, time) + INTERVAL 10 MINUTE <= entering
        ) AS late_rows
        FROM passes LEFT JOIN timed USING (batch_no) GROUP BY batch_no, dropped_reported
    """):
        assert (
            min(report["late_rows"], 1)
            <= report["dropped_reported"]
            <= report["late_rows"]
        )


@parametrize_queries("bridge_topics_to_landing")
def test_landing_files_respect_record_limit_and_have_topic_prefix(outcome):
    assert not outcome.fetch("""
        SELECT file_name FROM result GROUP BY file_name
        HAVING count(*) > 50 OR NOT bool_and(starts_with(file_name, topic || '-'))
    """)


@parametrize_queries("backlog_catch_up")
def test_backlog_is_copied_exactly_once_in_bounded_offset_ordered_batches(outcome):
    outcome.assert_matches("""
        SELECT topic, partition_no, offset_no, produced_at,
            octet_length(record_value) AS value_bytes
        FROM topic_records
    """)
    limit = ceil(outcome.table.num_rows / 4)
    assert not outcome.fetch(
        f"SELECT batch_id FROM result GROUP BY 1 HAVING count(*) > {limit}"
    )
    assert not outcome.fetch("""
        FROM result
        QUALIFY batch_id < lag(batch_id) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
    """)


@parametrize_queries("avro_orders_ingest", on=("recorded",))
def test_decoded_avro_order_id_matches_record_key(outcome):
    (counts,) = outcome.fetch("""
        SELECT count(*) AS records, count(schema_id) AS decoded,
            count(*) FILTER (order_id <> decode(record_key)) AS mismatched,
            count(DISTINCT schema_id) AS versions
        FROM topic_records LEFT JOIN result USING (partition_no, offset_no)
        WHERE topic = 'orders_avro'
    """)
    assert counts["decoded"] > 0.9 * counts["records"]
    assert (counts["mismatched"], counts["versions"]) == (0, 3)


@parametrize_queries("direct_vs_bridge_comparison")
def test_duplicates_occur_only_after_bridge_crash(outcome):
    (accepted,) = outcome.fetch(
        f"SELECT count(*) AS n FROM ({SQL_STATEMENTS['direct_topic_bronze']})"
    )
    for route in ("direct", "bridge"):
        rows = [row for row in outcome.rows if row["route"] == route]
        assert sum(row["records"] for row in rows) == accepted["n"]
        for row in rows:
            replayed = route == "bridge" and row["crashed"]
            assert row["duplicate_rows"] == (row["records"] if replayed else 0)


@parametrize_queries("direct_vs_bridge_comparison", on=("recorded",))
def test_latency_includes_polling_and_scheduling_delays(outcome):
    for row in (row for row in outcome.rows if row["records"] > 30):
        median_wait_s = (row["p50_ms"] - row["processing_ms"]) / 1000
        max_wait_s = (row["max_ms"] - row["processing_ms"]) / 1000
        if row["route"] == "direct":
            assert 2 < median_wait_s < 8 < max_wait_s <= 10
        else:
            assert 30 < median_wait_s < 100 < max_wait_s <= 130


@parametrize_queries("lab_tumbling_vs_sliding")
def test_window_report_is_sorted_by_type_and_start(outcome):
    sort_keys = [(row["window_type"], row["window_start"]) for row in outcome.rows]
    assert sort_keys == sorted(sort_keys)


@parametrize_queries("outage_catch_up_to_gold")
def test_catch_up_stages_respect_batch_size_limit(outcome):
    (lines,) = outcome.fetch("SELECT count(*) AS n FROM landing_lines")
    for row in outcome.rows:
        assert row["largest_batch"] <= ceil(lines["n"] / 8)
        assert row["largest_batch"] * row["batch_count"] >= row["rows_read"]


@parametrize_queries("table_compaction_retention")
def test_maintenance_compacts_closed_partitions_and_skips_open_partition(outcome):
    for row in outcome.fetch("""
        SELECT action, files_before, files_after,
            count(DISTINCT date_trunc('hour', landed_at)) AS hours
        FROM result JOIN order_events ON landing_date = (landed_at + INTERVAL 330 MINUTE)::DATE
        GROUP BY landing_date, action, files_before, files_after
    """):
        expected = {"OPEN": row["files_before"], "COMPACTED": 1, "EXPIRED": 0}
        assert (
            row["files_before"] >= row["hours"]
            and row["files_after"] == expected[row["action"]]
        )


@parametrize_queries("state_growth_monitor", on=("recorded",))
def test_only_dedup_without_expiry_has_unbounded_state(outcome):
    assert {row["job"] for row in outcome.rows if row["unbounded_growth"]} == {
        "dedup_by_id"
    }


@parametrize_queries("state_growth_monitor")
def test_dedup_without_expiry_retains_every_emitted_id_in_state(outcome):
    (emitted,) = outcome.fetch(
        f"SELECT count(*) AS n FROM ({SQL_STATEMENTS['silver_orders_dedup']})"
    )
    state_row_counts = [
        row["state_rows"] for row in outcome.rows if row["job"] == "dedup_by_id"
    ]
    assert max(state_row_counts, default=0) == emitted["n"]


@parametrize_queries("unpaid_risk_model", on=("awkward", "empty", "larger"))
def test_every_held_out_order_gets_a_probability(outcome):
    outcome.assert_matches(
        f"SELECT * EXCLUDE (unpaid) FROM ({SQL_STATEMENTS['held_out_orders']})"
    )
    assert all(0 < row["unpaid_probability"] < 1 for row in outcome.rows)


@parametrize_queries("unpaid_risk_model", on=("larger",))
def test_unpaid_risk_model_meets_auc_threshold(outcome):
    scores = defaultdict(list)
    for row in outcome.fetch(f"""
        SELECT unpaid, unpaid_probability
        FROM result JOIN ({SQL_STATEMENTS["held_out_orders"]}) USING (order_id)
        WHERE result.order_ts < '2026-03-14 15:30:00+00'
    """):
        scores[row["unpaid"]].append(row["unpaid_probability"])
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    )
    assert u_statistic / (len(scores[True]) * len(scores[False])) >= 0.64


@parametrize_queries("item_demand_forecast", on=("awkward", "empty", "larger"))
def test_every_item_and_window_gets_a_forecast(outcome):
    outcome.assert_matches(
        f"SELECT * EXCLUDE (daily_mean) FROM ({SQL_STATEMENTS['held_out_demand']})"
    )
    predictions = [row["expected_units"] for row in outcome.rows]
    assert all(isfinite(units) and units >= 0 for units in predictions)


@parametrize_queries("item_demand_forecast", on=("larger",))
def test_forecast_outperforms_daily_mean_baseline(outcome):
    (errors,) = outcome.fetch(f"""
        SELECT sum((expected_units - units_sold) ** 2) AS model,
            sum((daily_mean - units_sold) ** 2) AS mean
        FROM result JOIN ({SQL_STATEMENTS["held_out_demand"]}) USING (item_id, window_start, units_sold)
    """)
    assert errors["model"] <= 0.8 * errors["mean"]
