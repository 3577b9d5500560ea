"""Lease-based locking that prevents concurrent writes to a table."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from tallyhouse.sources.folders import Folder

LEASE_SECONDS = 120
_HEARTBEAT_FILE = "heartbeat"


class TableLockedError(RuntimeError):
    """Raised when another job holds the table's write lock."""


@contextmanager
def sole_writer(table: Folder) -> Iterator[None]:
    """Hold an exclusive write lock on the table while the block runs, or raise ``TableLockedError``.

    Each writer registers its lease before checking for others, so if two start together, at least one detects the
    conflict. A heartbeat thread renews the lease. A killed writer's lease expires after ``LEASE_SECONDS``.
    """
    leases_dir = table.child("_writers")
    stop_event = Event()
    own_lease = leases_dir.temporary_child()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 6):
            own_lease.touch(_HEARTBEAT_FILE)

    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        own_lease.touch(_HEARTBEAT_FILE)
        heartbeats = leases_dir.modification_times(f"*/{_HEARTBEAT_FILE}")
        now = heartbeats.pop(own_lease.child(_HEARTBEAT_FILE).absolute_path())
        if any(
            now - heartbeat_ts < LEASE_SECONDS for heartbeat_ts in heartbeats.values()
        ):
            raise TableLockedError(
                f"Another job is writing to {table.path}, or did so less than {LEASE_SECONDS} s ago."
            )
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        own_lease.remove_if_own()
