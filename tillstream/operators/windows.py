"""Tumbling and sliding event-time windows, for batches and streams alike."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import interval_text
from tillstream.operators.event_time import SHIFT, has_cutoff, shifted_back


@dataclass(frozen=True)
class Windows:
    """Half-open windows of one `length` that start at every multiple of `slide`.

    Without a slide they tumble. The slide need not divide the length.
    """

    length: timedelta
    slide: timedelta | None = None

    def __post_init__(self):
        if not timedelta(0) < self.step <= self.length:
            raise ValueError("a window's slide must be positive and at most its length")

    @property
    def step(self) -> timedelta:
        """The time from one window's start to the next."""
        return self.length if self.slide is None else self.slide

    @property
    def kind(self) -> str:
        """`tumbling` or `sliding`."""
        return "tumbling" if self.step == self.length else "sliding"

    def label(self) -> Column:
        """The constant column `window_type`: `TUMBLING` or `SLIDING`."""
        return F.lit(self.kind.upper()).alias("window_type")

    def of(self, rows: DataFrame, event_time: str) -> Column:
        """The column `window`. A row is repeated for each window that holds its event time."""
        first_start = (
            SHIFT % self.step if has_cutoff(rows, event_time) else timedelta(0)
        )
        return F.window(
            event_time, *map(interval_text, (self.length, self.step, first_start))
        )


def window_totals(
    rows: DataFrame,
    event_time: str,
    windows: Windows,
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """`keys`, `window_start`, `window_end` and `aggregates` for each non-empty window.

    Each task aggregates its own rows first, so a hot key adds little to the shuffle. On a stream
    with a lateness bound, a row is emitted once, when the cutoff reaches its window's end.
    """
    totals = rows.groupBy(*keys, windows.of(rows, event_time)).agg(*aggregates)
    return totals.select(
        *keys, *_bounds(rows, event_time), *totals.columns[len(keys) + 1 :]
    )


def with_windows(rows: DataFrame, event_time: str, windows: Windows) -> DataFrame:
    """Repeat each row for every window that holds it, adding `window_start` and `window_end`."""
    placed = rows.select("*", windows.of(rows, event_time))
    return placed.select(*rows.columns, *_bounds(rows, event_time))


def stack_by_kind(tables: Mapping[Windows, DataFrame]) -> DataFrame:
    """The rows of several window tables, each led by its `window_type`."""
    labelled = (table.select(windows.label(), "*") for windows, table in tables.items())
    return reduce(DataFrame.unionByName, labelled)


def _bounds(rows: DataFrame, event_time: str) -> list[Column]:
    real = shifted_back if has_cutoff(rows, event_time) else F.col
    return [real(f"window.{edge}").alias(f"window_{edge}") for edge in ("start", "end")]
