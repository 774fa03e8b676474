"""Lease-based locking that prevents concurrent runs of a job. Leases expire, so a killed run cannot block its restart."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from placeflow.sources.files import Location

LEASE_DURATION = timedelta(seconds=30)
RENEWALS_PER_LEASE = 15


class RunInProgress(RuntimeError):
    """Another run of the same job holds the lock."""


@contextmanager
def leased(claims: Location, lease: timedelta = LEASE_DURATION) -> Iterator[None]:
    """Acquire a lease in the `claims` directory and renew it in the background until the context exits.

    If another run holds a lease, wait for it to expire or be released. Raise RunInProgress if it is renewed instead.
    """
    lease_file = claims.new_child(f"{lease // timedelta(milliseconds=1)}-")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease.total_seconds() / RENEWALS_PER_LEASE):
            lease_file.set_modified(_now_ms())

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    lease_file.create_record({"application": claims.spark.sparkContext.applicationId})
    heartbeat_thread.start()
    try:
        for name in set(claims.names()) - {lease_file.name}:
            _wait_for_lease_expiry(claims / name)
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file.discard()


def _wait_for_lease_expiry(lease_file: Location) -> None:
    lease_ms = int(lease_file.name.partition("-")[0])
    initial_mtime = lease_file.modified()
    while (
        current_mtime := lease_file.modified()
    ) is not None and _now_ms() < current_mtime + lease_ms:
        if current_mtime != initial_mtime:
            raise RunInProgress(f"another run holds {lease_file.path}")
        time.sleep(0.1)


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
