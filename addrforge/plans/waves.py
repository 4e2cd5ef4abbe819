"""Resumable file loads, committed in batches called waves."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from addrforge.operators.ordering import number_rows
from addrforge.sources.scratch import stage
from addrforge.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

# Broadcast a wave's paths up to this limit to avoid shuffling packed file contents.
MAX_BROADCAST_PATHS = 500_000


@dataclass(frozen=True)
class Pace:
    """Limits on the number of files per commit and the number of commits per run."""

    files_per_commit: int | None = None
    max_commits: int | None = None

    def __post_init__(self) -> None:
        limits = (self.files_per_commit, self.max_commits)
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("a load needs at least one file per commit and one commit")

    @classmethod
    def halfway(cls, files: DataFrame) -> Pace:
        """Return limits that stop a load after committing the first half of the files."""
        return cls(files_per_commit=max(files.count() // 2, 1), max_commits=1)


SINGLE_WAVE = Pace()


@dataclass(frozen=True)
class Wave:
    """A batch of files committed together, and the ``report`` from all previous waves, if any."""

    files: DataFrame
    report: DataFrame | None


def load_in_waves(
    warehouse: Warehouse,
    files: DataFrame,
    process_wave: Callable[[Wave], Mapping[str, Change]],
    *,
    report: str,
    identity: Mapping[str, object],
    pace: Pace = SINGLE_WAVE,
) -> bool:
    """Commit the changes from ``process_wave`` for each wave. Return whether all files are loaded.

    ``process_wave`` must write the ``report`` table with one row per ``path``. This table tracks
    the committed files and is published in the same commit as their rows. An unfinished load with
    the same ``identity`` (its input and options) resumes with the files missing from the report.
    Any other load starts from scratch.
    """

    def build_state(finished: bool) -> dict:
        return {"load": dict(identity), "finished": finished}

    prev_report = (
        warehouse.read(report)
        if warehouse.progress.get(report) == build_state(False)
        else None
    )
    if prev_report is None and pace.files_per_commit is None:
        warehouse.commit(
            process_wave(Wave(files, None)), progress={report: build_state(True)}
        )
        return True

    pending = files.select("path")
    if prev_report is not None:
        pending = pending.join(prev_report, "path", "left_anti")
    queue = stage(number_rows(pending, ["path"]))
    num_pending = queue.count()
    wave_size = pace.files_per_commit or num_pending
    num_commits = 0
    while num_commits != pace.max_commits:
        paths = queue.filter(
            col("position").between(
                num_commits * wave_size + 1, (num_commits + 1) * wave_size
            )
        )
        min_path, max_path = paths.agg(F.min("path"), F.max("path")).head()
        if min(wave_size, num_pending) <= MAX_BROADCAST_PATHS:
            paths = broadcast(paths)
        num_commits += 1
        # The range filter lets the scan skip other waves' files; the semi join selects this wave's.
        in_range = files.filter(col("path").between(min_path, max_path))
        wave = Wave(in_range.join(paths, "path", "left_semi"), prev_report)
        is_last = num_commits * wave_size >= num_pending
        warehouse.commit(process_wave(wave), progress={report: build_state(is_last)})
        log.info("committed the files from %s to %s", min_path, max_path)
        if is_last:
            return True
        prev_report = warehouse.read(report)
    return False
