"""A watermark that jobs can read, to handle late rows that Spark would silently drop."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import micros
from tillstream.operators.event_time import EVENT_TIME_SHIFT, cutoff_after
from tillstream.schemas import LONG, struct
from tillstream.storage.journal import Journal
from tillstream.storage.workspace import Workspace


class BatchWatermark:
    """The maximum event time of all previous micro-batches, minus a delay.

    It is persisted by batch ID, so it survives a restart and a retried batch uses the same
    watermark as its first attempt.
    """

    def __init__(
        self, workspace: Workspace, name: str, event_time: str, delay: timedelta
    ):
        self._journal = Journal(
            workspace, f"cutoffs/{name}", struct(newest_micros=LONG)
        )
        self._event_time = event_time
        self._delay = delay

    def entering(self, batch_id: int) -> Column:
        """Return a batch's watermark as a constant column; null until an event has been seen."""
        return F.timestamp_micros(self._newest_before(batch_id)) - self._delay

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance the watermark for subsequent batches using this batch's event times."""
        max_ts = F.greatest(
            F.max(F.unix_micros(self._event_time)), self._newest_before(batch_id)
        )
        self._journal.write(
            {"newest_micros": batch_df.agg(max_ts).first()[0]}, batch_id
        )

    def settled_in(self, batch_id: int) -> Column:
        """Return a predicate for the batch's rows that have no on-time duplicate in other batches.

        Call this after `advance`. Matching rows are newer than all rows of previous batches, and
        `with_cutoff` treats their event times as late in all subsequent batches.
        """
        max_ts = self._journal.latest(before=batch_id + 1)["newest_micros"]
        if max_ts is None:
            return F.lit(False)
        ts = F.unix_micros(self._event_time)
        # Times that are not past the Unix epoch once shifted are late even in the first batch.
        lower_bound = F.greatest(
            self._newest_before(batch_id), F.lit(-micros(EVENT_TIME_SHIFT))
        )
        return (ts > lower_bound) & (ts < cutoff_after(max_ts, self._delay))

    def _newest_before(self, batch_id: int) -> Column:
        record = self._journal.latest(before=batch_id)
        return F.lit(record and record["newest_micros"]).cast(LONG)
