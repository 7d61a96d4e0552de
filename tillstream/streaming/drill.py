"""Fault injection for recovery testing: crash a job between writing a batch and committing it."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillstream.streaming.jobs import ForeachBatchJob


class _CrashingJob(ForeachBatchJob):
    def __init__(self, job: ForeachBatchJob):
        super().__init__(job.workspace, job.name, job.rows)
        self.output_mode = job.output_mode
        self.crashed = False
        self._job = job

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._job.write_batch(batch_df, batch_id)
        self.crashed = True
        raise RuntimeError(
            "recovery drill: stopping on purpose before progress is saved"
        )


def crash_before_commit(job: ForeachBatchJob) -> bool:
    """Fail `job` after it writes its next micro-batch, so that its next pass retries the batch.

    Returns whether there was a micro-batch to write. Any other failure is raised as usual.
    """
    crashing_job = _CrashingJob(job)
    try:
        crashing_job.run_pass()
    except StreamingQueryException:
        if not crashing_job.crashed:
            raise
    return crashing_job.crashed
