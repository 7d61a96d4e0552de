"""A stream-stream interval join that stages and profiles each pass's new rows before joining.

Both sides are first written to narrow staging tables. Statistics from those tables allow three
things that Spark's built-in join cannot do:

* Spark adds every row to the state store, even one that is evicted at the end of the same pass.
  Here, rows that can match neither a buffered row nor a future one are "settled": they go through
  the same join in batch mode. Only the "open" rows, at both ends of the pass's event-time range,
  enter the state store. An anti join also settles already matched left rows behind the watermark.
* A key that becomes hot is salted starting from the first time slot that has no rows yet.
  Rows already in state keep their salt buckets, even across a restart.
* On restart Spark restores only the global watermark, which stalls unless both sides deliver their
  latest rows in the same pass. A side that does not gets a heartbeat at its max event time so far.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from tillstream.functions.times import micros
from tillstream.operators.event_time import (
    cutoff_after,
    with_cutoff,
    with_unshifted_times,
)
from tillstream.operators.interval_join import TICK, IntervalJoin, HotKeys
from tillstream.operators.joins import aggregate_hot_key_hashes, get_salt_bucket_count
from tillstream.schemas import INT, LONG, STRING, struct
from tillstream.session import SHUFFLE_PARTITIONS
from tillstream.storage.journal import Journal
from tillstream.storage.tables import BatchTable, write_split
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import StreamJob
from tillstream.streaming.passes import run_in_parallel
from tillstream.streaming.reports import PassReport
from tillstream.streaming.tuning import (
    BATCH_WRITE_SETTINGS,
    REQUIRED_SETTINGS,
    with_isolated_session,
)

_LONG_ARRAY = ArrayType(LONG)
_SIDE_STATE_SCHEMA = struct(
    next_batch=LONG,
    newest=LONG,
    hot=_LONG_ARRAY,
    batches=_LONG_ARRAY,
    rows=LONG,
    ticks=BooleanType(),
    settled=_LONG_ARRAY,
    last_due=LONG,
)
_PASS_PLAN_SCHEMA = struct(
    limit=STRING,
    pass_no=LONG,
    delivery=LONG,
    sides=ArrayType(_SIDE_STATE_SCHEMA),
    hot=ArrayType(
        struct(left=_LONG_ARRAY, right=_LONG_ARRAY, lanes=INT, first_slot=LONG)
    ),
)

_MIN_TIMESTAMP_MICROS = -(2**63)
# Spark evicts state at millisecond precision, so rows this close to the watermark are left to it.
_MARGIN_MICROS = 10_000


@dataclass(frozen=True)
class _SideState:
    """The read offset, max event time and latest hot keys of one side of the join.

    `rows` is the row count of the pass's new `batches`. Rows in the inclusive `settled` time range
    bypass the state store, except left rows after `last_due` that are still unmatched.
    """

    next_batch: int = 0
    newest: int | None = None
    hot: Sequence[int] = ()
    batches: Sequence[int] = ()
    rows: int = 0
    ticks: bool = False
    settled: Sequence[int] = ()
    last_due: int | None = None

    def settles(self, time_col: str) -> Column:
        return (
            F.unix_micros(time_col).between(*self.settled)
            if self.settled
            else F.lit(False)
        )

    def new_rows(self, table: BatchTable) -> DataFrame:
        return (
            table.read_batch(*self.batches)
            if self.batches
            else _build_placeholder_row(table).limit(0)
        )


@dataclass(frozen=True)
class _PassPlan:
    """The plan for one pass, persisted before execution so that retries are deterministic."""

    pass_no: int = -1
    delivery: int | None = None
    sides: Sequence[_SideState] = (_SideState(), _SideState())
    hot: Sequence[HotKeys] = ()


class StagedJoin:
    """Incrementally joins the `left` and `right` staging tables, one pass at a time.

    `delays` holds each side's watermark delay. `join_fn` joins two streams or two batches from
    those tables, given the hot keys, and `job_factory` builds the job that writes the result.
    `is_anti_join` indicates that `join_fn` returns only the unmatched left rows, unchanged.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        condition: IntervalJoin,
        schemas: tuple[StructType, StructType],
        delays: tuple[timedelta, timedelta],
        join_fn: Callable[[DataFrame, DataFrame, Sequence[HotKeys]], DataFrame],
        job_factory: Callable[[DataFrame], StreamJob],
        is_anti_join: bool = False,
    ):
        def make_table(suffix: str, schema: StructType) -> BatchTable:
            return BatchTable(workspace, f"staged/{name}/{suffix}", schema)

        self._spark = workspace.spark
        self._condition = condition
        self._times = (condition.left_time, condition.right_time)
        self._delays = delays
        self._joined = join_fn
        self._writing_job = job_factory
        self._is_anti_join = is_anti_join
        self._settings = (
            workspace.stream_settings | REQUIRED_SETTINGS | BATCH_WRITE_SETTINGS
        )
        # The streaming partition count is sized for state; batch shuffles use the session's value.
        self._settings.pop(SHUFFLE_PARTITIONS, None)
        staging_schemas = [
            struct(schema, **{TICK: BooleanType()}) for schema in schemas
        ]
        self.left, self.right = self._staged = list(
            map(make_table, ("left", "right"), staging_schemas)
        )
        self._open = list(map(make_table, ("open_left", "open_right"), staging_schemas))
        self._settled = make_table(
            "settled", join_fn(*map(_build_placeholder_row, self._staged), ()).schema
        )
        self._plans = Journal(workspace, f"join_plans/{name}", _PASS_PLAN_SCHEMA)
        self._plan = self._resume(condition.limit)
        self.job = self._build()

    @property
    def hot(self) -> list[HotKeys]:
        """The hot keys for each period that may still have rows in state."""
        return list(self._plan.hot)

    def cutoff(self) -> Column:
        """Return the watermark that applies to the next staged rows, or null if there is none yet."""
        return F.timestamp_millis(F.lit(self.job.cutoff_ms()).cast(LONG))

    def recover(self) -> PassReport | None:
        """Complete an interrupted pass, if there is one. This advances the watermark."""
        if self._plan.pass_no < self.job.reports.next_number():
            return None
        # Without a new file, Spark would not run the missed batch that applies the new watermark.
        table = self._settled
        table.write(
            _build_placeholder_row(table).limit(0), min([0, *table.batch_ids()]) - 1
        )
        return self._carry_out()

    def run_pass(self, delivery: int | None = None) -> PassReport:
        """Run one pass of the join over all newly staged rows."""
        recovery_report = self.recover()
        inputs = list(zip(self._staged, self._times, self._plan.sides, strict=True))
        if all(table.next_batch_id() <= side.next_batch for table, _, side in inputs):
            return recovery_report or self.job.run_pass(delivery)
        sides = run_in_parallel(
            self._spark, [partial(self._look_at, *args) for args in inputs]
        )
        previous_hot_keys = self.hot
        hot_keys = self._hot_from_now_on(*sides)
        plan = _PassPlan(
            self.job.reports.next_number(),
            delivery,
            self._with_settled(*sides),
            hot_keys,
        )
        self._save(plan)
        self._plan = plan
        if hot_keys != previous_hot_keys:
            self.job = self._build()
        return self._carry_out()

    def _build(self) -> StreamJob:
        streams = (table.stream() for table in self._open)
        joined_df = self._joined(
            *map(with_cutoff, streams, self._times, self._delays), self.hot
        )
        return self._writing_job(
            with_unshifted_times(joined_df).unionByName(self._settled.stream())
        )

    def _look_at(
        self, table: BatchTable, time_col: str, previous: _SideState
    ) -> _SideState:
        batch_ids = [
            batch_id
            for batch_id in table.batch_ids()
            if batch_id >= previous.next_batch
        ]
        max_time = None
        hot_keys = previous.hot
        row_count = 0
        if batch_ids:
            aggs = (
                F.max(F.unix_micros(time_col)),
                aggregate_hot_key_hashes([self._condition.key]),
                F.count("*"),
            )
            max_time, hot_keys, row_count = (
                table.read_batch(*batch_ids).agg(*aggs).first()
            )
        needs_heartbeat = previous.newest is not None and (
            max_time is None or max_time < previous.newest
        )
        next_batch = max(batch_ids, default=previous.next_batch - 1) + 1
        return _SideState(
            next_batch,
            previous.newest if needs_heartbeat else max_time,
            hot_keys,
            batch_ids,
            row_count,
            needs_heartbeat,
        )

    def _with_settled(self, left: _SideState, right: _SideState) -> list[_SideState]:
        """Set each side's event-time range of rows that can bypass the state store.

        A left row qualifies if it is later than all previous right rows and its join interval ends
        before this pass's watermark. A right row qualifies if it can match only such left rows. An
        anti join resolves a left row on its first match, so its range extends to the watermark.
        """
        if left.newest is None or right.newest is None:
            return [left, right]
        limit = micros(self._condition.limit)
        watermark = min(map(cutoff_after, (left.newest, right.newest), self._delays))
        eviction_bound = watermark - limit - _MARGIN_MICROS
        end, last_due = (
            (eviction_bound + limit, eviction_bound)
            if self._is_anti_join
            else (eviction_bound, None)
        )
        after_left, after_right = (
            _MIN_TIMESTAMP_MICROS if side.newest is None else side.newest + 1
            for side in self._plan.sides
        )
        return [
            replace(
                side, settled=(start, end) if start <= end else (), last_due=last_due
            )
            for side, start in (
                (left, after_right),
                (right, max(after_left, after_right) + limit),
            )
        ]

    def _carry_out(self) -> PassReport:
        settled_counts = run_in_parallel(
            self._spark, [self._pass_on_left, self._pass_on_right]
        )
        report = self.job.process(self._plan.delivery)
        rows_in = sum(side.rows + side.ticks for side in self._plan.sides)
        return self.job.keep_report(
            replace(report, rows_in=rows_in, rows_settled=sum(settled_counts))
        )

    def _pass_on_left(self) -> int:
        """Batch-join the settled left rows and return their count. Route the rest to the stream."""
        (left, right), time_col, open_table = (
            self._plan.sides,
            self._times[0],
            self._open[0],
        )
        open_df = self._open_rows(self.left, time_col, left)
        if not (left.settled and left.rows):
            self._write(open_table, open_df)
            return 0
        joined_df = self._joined(
            left.new_rows(self.left).filter(left.settles(time_col)),
            # Force a sort-merge join: narrow rows compress so well that Spark would broadcast millions.
            right.new_rows(self.right).hint("merge"),
            [HotKeys(left.hot, right.hot, get_salt_bucket_count(self._spark))],
        )
        if left.last_due is None:
            writes = ((self._settled, joined_df), (open_table, open_df))
            run_in_parallel(
                self._spark, [partial(self._write, *args) for args in writes]
            )
        else:
            combined_df = with_isolated_session(
                joined_df.unionByName(open_df), self._settings
            )
            is_open = ~left.settles(time_col) | (
                F.unix_micros(time_col) > left.last_due
            )
            write_split(
                combined_df, is_open, self._settled, open_table, self._plan.pass_no
            )
        return self._count_settled(open_table, left)

    def _pass_on_right(self) -> int:
        """Route the open right rows to the stream and return the number of settled rows."""
        right = self._plan.sides[1]
        time_col = self._times[1]
        open_table = self._open[1]
        self._write(open_table, self._open_rows(self.right, time_col, right))
        return self._count_settled(open_table, right)

    def _open_rows(
        self, staging_table: BatchTable, time_col: str, side: _SideState
    ) -> DataFrame:
        """Return a side's new rows outside its settled range, plus a heartbeat if needed."""
        open_df = side.new_rows(staging_table).filter(~side.settles(time_col))
        if side.ticks:
            heartbeat_values = {
                self._condition.key: F.lit(0),
                time_col: F.timestamp_micros(F.lit(side.newest)),
            }
            open_df = open_df.unionByName(
                _build_placeholder_row(
                    staging_table, heartbeat_values | {TICK: F.lit(True)}
                )
            )
        return open_df

    def _count_settled(self, open_table: BatchTable, side: _SideState) -> int:
        if not side.settled:
            return 0
        return (
            side.rows + side.ticks - open_table.read_batch(self._plan.pass_no).count()
        )

    def _write(self, table: BatchTable, df: DataFrame) -> None:
        table.write(with_isolated_session(df, self._settings), self._plan.pass_no)

    def _hot_from_now_on(self, left: _SideState, right: _SideState) -> list[HotKeys]:
        slot_micros = micros(self._condition.slot)
        periods, latest = list(self.hot), [HotKeys(), *self.hot][-1]
        if (set(left.hot), set(right.hot)) != (set(latest.left), set(latest.right)):
            next_slots = [
                side.newest // slot_micros + 1
                for side in self._plan.sides
                if side.newest is not None
            ]
            first_slot = max(next_slots, default=HotKeys.first_slot)
            periods = [period for period in periods if period.first_slot < first_slot]
            salt_bucket_count = get_salt_bucket_count(self._spark)
            periods.append(HotKeys(left.hot, right.hot, salt_bucket_count, first_slot))
        if len(periods) > 1 and (watermark_ms := self.job.cutoff_ms()) is not None:
            oldest_open_slot = (
                watermark_ms * 1000 - micros(self._condition.limit)
            ) // slot_micros
            while len(periods) > 1 and periods[1].first_slot < oldest_open_slot:
                del periods[0]
        return periods

    def _save(self, plan: _PassPlan) -> None:
        self._plans.write({"limit": str(self._condition.limit)} | asdict(plan))

    def _resume(self, limit: timedelta) -> _PassPlan:
        if self._plans.latest() is None:
            self._save(_PassPlan())
        saved = self._plans.latest()
        if saved["limit"] != str(limit):
            raise ValueError(
                f"this job holds rows under a time limit of {saved['limit']}, and could not find "
                f"them under one of {limit}: start it in a new workspace"
            )
        if "pass_no" not in saved:
            raise ValueError(
                "this job was saved in an older layout: start it in a new workspace"
            )
        sides = [_SideState(**side) for side in saved["sides"]]
        hot_keys = [HotKeys(**period) for period in saved["hot"]]
        return _PassPlan(saved["pass_no"], saved["delivery"], sides, hot_keys)


def stage_batch(table: BatchTable, df: DataFrame, batch_id: int) -> None:
    """Write a batch to the staging table for one side of a `StagedJoin`."""
    table.write(df.withColumn(TICK, F.lit(False)), batch_id)


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Drop heartbeat rows and their flag column from a batch.

    On a stream, this filter would be pushed down and applied before the watermark.
    """
    return df.filter(~F.col(TICK)).drop(TICK)


def _build_placeholder_row(
    table: BatchTable, known: Mapping[str, Column] | None = None
) -> DataFrame:
    """Build a single row with the table's schema, null in all but the `known` columns."""
    values = dict.fromkeys(table.schema.names, F.lit(None)) | dict(known or {})
    columns = (
        values[field.name].cast(field.dataType).alias(field.name)
        for field in table.schema
    )
    return table.spark.range(0, 1, 1, 1).select(*columns)
