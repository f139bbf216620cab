"""Commit protocol for replacing a batch job's previous output.

Downstream tools always read from ``<output_dir>/<job>/current``. Overwriting it in place would
destroy the last good output before the new one exists and expose a mix of both to readers. Instead,
each run writes to a folder in ``drafts`` and renames it to ``current`` only once it is complete.
The previous output is first moved to ``superseded``. If a run is interrupted between those two
renames, the next run completes the pending commit before writing its own draft.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paysieve.errors import ConcurrentCommitError
from paysieve.files import Folder
from paysieve.sources.csv_tables import read_csv, write_csv
from paysieve.sources.tables import read_back_parquet
from paysieve.workspace import resolve_output_folder

CURRENT = "current"
DRAFTS = "drafts"
SUPERSEDED = "superseded"

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """Paths to a run's draft, its published output and the archived previous output."""

    draft: str
    current: str
    superseded: str


@contextmanager
def publishing(
    spark: SparkSession, output_dir: str | None, job: str
) -> Iterator[Publication]:
    """Create a draft that replaces all of the job's previous output if the block succeeds.

    An incomplete draft is never published, so an interrupted run needs no cleanup before a rerun.
    """
    root = Folder(spark, f"{resolve_output_folder(spark, output_dir, 'output')}/{job}")
    if uncommitted_draft := _find_uncommitted_draft(spark, root):
        root.reveal(uncommitted_draft, CURRENT)
    run_id = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    draft, superseded = _get_run_folders(run_id)
    root.create(draft)
    yield Publication(*(f"{root.path}/{name}" for name in (draft, CURRENT, superseded)))

    if root.exists(CURRENT):
        root.create(SUPERSEDED)
        root.reveal(CURRENT, superseded)
    if not root.reveal(draft, CURRENT):
        raise ConcurrentCommitError(f"another run published {root.path}/{CURRENT}")
    _LOG.info("published %s/%s", root.path, CURRENT)


def find_published_folder(spark: SparkSession, output_dir: str, job: str) -> str | None:
    """Return the output folder of the job's last complete run, or None if there is none."""
    root = Folder(spark, f"{output_dir}/{job}")
    name = _find_uncommitted_draft(spark, root) or CURRENT
    return f"{root.path}/{name}" if root.exists(name) else None


def publish_as_parquet(
    df: DataFrame, output_dir: str | None, job: str, name: str, *partition_by: str
) -> DataFrame:
    """Publish ``df`` as Parquet, replacing the job's entire output, and read it back."""
    with publishing(df.sparkSession, output_dir, job) as output:
        df.write.partitionBy(*partition_by).parquet(f"{output.draft}/{name}")
    return read_back_parquet(df, f"{output.current}/{name}")


def publish_as_csv(
    df: DataFrame, output_dir: str | None, job: str, name: str
) -> DataFrame:
    """Publish ``df`` as CSV, replacing the job's entire output, and read it back."""
    with publishing(df.sparkSession, output_dir, job) as output:
        write_csv(df, output.draft, name)
    return read_csv(df.sparkSession, output.current, name, df.schema)


def _get_run_folders(run_id: str) -> tuple[str, str]:
    return f"{DRAFTS}/{run_id}", f"{SUPERSEDED}/until-{run_id}"


def _find_uncommitted_draft(spark: SparkSession, root: Folder) -> str | None:
    """Find the draft of a run interrupted between archiving the previous output and committing."""
    if not root.exists(CURRENT):
        for run_id in reversed(Folder(spark, f"{root.path}/{DRAFTS}").names()):
            draft, superseded = _get_run_folders(run_id)
            if root.exists(superseded):
                return draft
    return None
