"""File-based leases that prevent concurrent runs of a scheduled job, even across applications."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from tillstream.storage.files import FileSystemClient
from tillstream.storage.workspace import Workspace

_EXPIRY_PREFIX = "until-"


class JobAlreadyRunningError(RuntimeError):
    """Raised when another run of the job holds the lease."""


@contextmanager
def exclusive_run(
    workspace: Workspace, name: str, term: timedelta = timedelta(minutes=5)
) -> Iterator[None]:
    """Hold the lease `name` for the duration of the block, or raise `JobAlreadyRunningError`.

    Each run writes its own claim before checking for others, so if two start concurrently, at
    least one detects the conflict. A heartbeat thread renews the lease. If a run is killed, its
    lease expires after `term` and the next run can acquire it.
    """
    fs = workspace.files
    lease_dir = workspace.folder("leases", name)
    stop_event = threading.Event()

    with fs.temporary(lease_dir, prefix="claim-") as claim_path:

        def renew_lease() -> None:
            expires_at_ms = int((time.time() + term.total_seconds()) * 1000)
            fs.make_folder(f"{claim_path}/{_EXPIRY_PREFIX}{expires_at_ms}")

        def run_heartbeat() -> None:
            while not stop_event.wait(term.total_seconds() / 3):
                renew_lease()

        renew_lease()
        other_claims = {f"{lease_dir}/{entry}" for entry in fs.names(lease_dir)} - {
            claim_path
        }
        if any(_is_lease_active(fs, path) for path in other_claims):
            raise JobAlreadyRunningError(
                f"another run of {name} is active in {workspace.root}"
            )

        heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()


def _is_lease_active(fs: FileSystemClient, claim_path: str) -> bool:
    return max(fs.numbers(claim_path, _EXPIRY_PREFIX), default=0) > time.time() * 1000
