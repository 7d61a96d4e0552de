"""Run a bounded number of streaming passes that resume from the same checkpoint."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from typing import Protocol, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillstream.storage.workspace import Workspace
from tillstream.streaming.reports import PassReport

Result = TypeVar("Result")


class Job(Protocol):
    """Interface for jobs that run one pass at a time."""

    workspace: Workspace

    def run_pass(self, delivery: int | None = None) -> PassReport:
        """Process all available data and stop."""


def run_in_parallel(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, inheriting the caller's job group and scheduler pool.

    If one fails, the others still finish before its error is raised.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_jobs_in_parallel(*jobs: Job, delivery: int | None = None) -> list[PassReport]:
    """Run one pass of each job concurrently. The jobs must not read each other's output."""
    spark = jobs[0].workspace.spark
    return run_in_parallel(spark, [partial(job.run_pass, delivery) for job in jobs])


def run_passes(deliveries: Iterable[int], *jobs: Job) -> list[PassReport]:
    """Run one pass of every job for each delivery yielded by a `Replay` or by `ticks`."""
    return [
        report
        for delivery in deliveries
        for report in run_jobs_in_parallel(*jobs, delivery=delivery)
    ]


def ticks(num_passes: int, interval: timedelta) -> Iterator[int]:
    """Yield `num_passes` pass numbers for a live source, sleeping for `interval` between them."""
    for pass_no in range(num_passes):
        if pass_no:
            time.sleep(interval.total_seconds())
        yield pass_no
