"""Append-only journals for streams whose batches update keys across a whole table.

Merging such a batch would rewrite the whole table. Instead, each batch appends its entries to a
journal, at a cost proportional to the batch size. Periodically, and when the stream ends, a single
commit compacts the journal into the next snapshot and clears it. Readers see regular tables as of
the latest snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame

from addrforge.sources.scratch import temporary_scratch
from addrforge.sources.warehouse import Append, Change, Drop, Warehouse
from addrforge.streaming.feeds import running


@dataclass(frozen=True)
class Snapshots:
    """Snapshot interval (``seconds``) and file retention for a running stream.

    With ``discard_old``, each snapshot first deletes files that this run wrote and an earlier
    snapshot superseded, so readers have one interval to finish. Files that predate the run are
    never deleted.
    """

    seconds: float = 900
    discard_old: bool = False

    def __post_init__(self) -> None:
        if self.seconds <= 0:
            raise ValueError("the time between snapshots must be positive")


DEFAULT_SNAPSHOT_POLICY = Snapshots()


@dataclass(frozen=True)
class Journal:
    """Append-only log of a named stream's recent batches.

    ``entries`` maps a batch to journal rows, and ``fold`` compacts those rows into table changes.
    """

    warehouse: Warehouse
    name: str
    fold: Callable[[DataFrame], Mapping[str, Change]]
    entries: Callable[[DataFrame], DataFrame] = lambda batch: batch

    @property
    def table(self) -> str:
        """Name of the table that holds the entries appended since the last snapshot."""
        return f"{self.name}_journal"

    def follow(
        self,
        stream: DataFrame,
        snapshots: Snapshots = DEFAULT_SNAPSHOT_POLICY,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Consume all available input, or run indefinitely at the trigger interval ``every``.

        Entries left by a crashed run are included in the next snapshot.
        """
        warehouse, write_lock = self.warehouse, Lock()

        def build_changes(batch: DataFrame) -> dict[str, Change]:
            return {self.table: Append(self.entries(batch))}

        with running(
            stream,
            warehouse,
            self.name,
            build_changes,
            every,
            state_partitions,
            write_lock,
        ) as query:
            terminated = False
            while not terminated:
                terminated = query.awaitTermination(snapshots.seconds)
                with write_lock:
                    self._snapshot(snapshots.discard_old)

    def _snapshot(self, discard_old: bool) -> None:
        warehouse = self.warehouse
        if warehouse.has(self.table):
            if discard_old:
                warehouse.discard_replaced()
            with temporary_scratch(warehouse.spark):
                warehouse.commit(
                    {**self.fold(warehouse.read(self.table)), self.table: Drop()}
                )
