"""Read and compact the backup log, which has one line per job per daily report until the job ends."""

from pyspark.sql import DataFrame

from rackledger.operators.rows import get_latest_by_key
from rackledger.sinks.warehouse import Table
from rackledger.sources.landing import Landing

# SQL predicates for filtering jobs or log lines.
SUCCEEDED = "job_status = 'success'"
FAILED_OR_MISSED = "job_status IN ('failed', 'missed')"
HAS_ENDED = "job_status IN ('success', 'failed', 'missed')"


def read_latest_jobs(landing: Landing, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest log line for each ``job_id``. Unneeded columns aren't read or shuffled.

    If :func:`compact_jobs` has run since the log last changed, this is a plain scan.
    """
    compacted = _compacted_table(landing)
    if (
        compacted.exists()
        and compacted.notes()["log"] == landing.location("backup_log").fingerprint()
    ):
        return compacted.read().select("job_id", *columns)
    lines = landing.table("backup_log").select("job_id", "reported_at", *columns)
    return get_latest_by_key(lines, ["job_id"], "reported_at").drop("reported_at")


def compact_jobs(landing: Landing) -> None:
    """Materialize each job's latest line next to the log, so that analyses don't each shuffle the largest table."""
    notes = {"log": landing.location("backup_log").fingerprint()}
    _compacted_table(landing).replace(
        get_latest_by_key(landing.table("backup_log"), ["job_id"], "reported_at"), notes
    )


def _compacted_table(landing: Landing) -> Table:
    return Table(landing.folder / "compacted_backup_log")
