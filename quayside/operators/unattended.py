"""Scheduled loads, with preflight checks, retries and a lease that prevents concurrent runs."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from itertools import count
from time import sleep

from pyspark.sql import SparkSession

from quayside.errors import RunInProgress
from quayside.operators.landing import LANDED, land_file
from quayside.operators.loading import LoadReport, Scan, load_landed_file, prepare_zones
from quayside.operators.tables import table_exists
from quayside.settings import LoadSettings
from quayside.sources.parquet import scan_parquet
from quayside.sources.publishers import Fetch
from quayside.sources.zones import Zone, open_zone

log = logging.getLogger(__name__)

LEASE_SECONDS = 120.0


@dataclass(frozen=True)
class Attempt:
    number: int
    copied: bool
    error: Exception | None = None


def load_with_retries(
    spark: SparkSession,
    settings: LoadSettings,
    *,
    fetch: Fetch | None = None,
    scan: Scan = scan_parquet,
    on_attempt: Callable[[Attempt], None] = lambda attempt: None,
) -> LoadReport:
    """Run the load, retrying up to ``settings.retries`` times. Re-raise the last error if every attempt fails.

    Attempts share state only through storage and the catalog, so a new process resumes the same
    way as a retry. ``on_attempt`` is called with the outcome of each attempt.
    """
    with ExitStack() as stack:
        lease_acquired = False
        for attempt_number in count(1):
            land_status = None
            try:
                check_stores(spark, settings)
                if not lease_acquired:
                    lease_zone = open_zone(spark, settings.warehouse).child(
                        f"_runs/{settings.target.lower()}"
                    )
                    stack.enter_context(exclusive_run(lease_zone))
                    lease_acquired = True
                land_status = land_file(
                    spark, settings.source, settings.raw_zone, settings.key, fetch
                )
                report = LoadReport(
                    land_status, *load_landed_file(spark, settings, scan)
                )
            except Exception as error:
                on_attempt(Attempt(attempt_number, land_status == LANDED, error))
                if attempt_number > settings.retries:
                    raise
                log.warning(
                    "Attempt %d failed (%s) and will be repeated",
                    attempt_number,
                    type(error).__name__,
                )
                sleep(settings.retry_wait_seconds)
            else:
                on_attempt(Attempt(attempt_number, land_status == LANDED))
                return report


def check_stores(spark: SparkSession, settings: LoadSettings) -> None:
    """Raise unless the zones exist or can be created. Only warn on catalog errors, as landing needs no catalog."""
    prepare_zones(spark, settings)
    try:
        table_exists(spark, settings.target)
    except Exception as error:
        log.warning("The catalog of %s does not answer: %s", settings.target, error)


@contextmanager
def exclusive_run(claims: Zone, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Hold a lease for the duration of the block, or raise RunInProgress.

    Each run writes its own lease file to ``claims`` before checking for others, so if two runs start
    concurrently, at least one detects the other. A heartbeat renews the lease while the run is active;
    a crashed run's lease expires. Lease age is measured using only the store's clock.
    """
    lease_id = uuid.uuid4().hex
    stop_event = threading.Event()

    def write_lease() -> None:
        with claims.store.open_output_stream(claims.path(lease_id)) as stream:
            stream.write(lease_id.encode())

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            try:
                write_lease()
            except OSError as error:
                log.warning("The run's lease was not renewed: %s", error)

    claims.create()
    write_lease()
    heartbeat_thread = threading.Thread(
        target=renew_lease, name="quayside-lease", daemon=True
    )
    heartbeat_thread.start()
    try:
        lease_mtimes = {
            entry.key: entry.modified_ns
            for entry in claims.entries("")
            if not entry.is_folder
        }
        now_ns = lease_mtimes.pop(lease_id)
        if any(
            now_ns - mtime_ns < lease_seconds * 1e9
            for mtime_ns in lease_mtimes.values()
        ):
            raise RunInProgress(f"another run holds a claim in {claims.uri}")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        with suppress(OSError):
            claims.store.delete_file(claims.path(lease_id))
