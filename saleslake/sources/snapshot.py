"""Serve multiple report requests from a cached snapshot of the lake."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from saleslake.sources.scratch import ScratchFolder

SNAPSHOT_TTL_SECONDS = 300


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time copy of a DataFrame and the time it was loaded."""

    rows: DataFrame
    loaded_at: float


class SnapshotCache:
    """Caches the result of `load` and reloads it on the first request after the TTL expires.

    `persist` alone is not a snapshot: Spark recomputes it from the current files after an append
    or executor loss. The rows are therefore written to shared storage and cached from there.
    For a large lake, `load` should return a summary, such as `reports.dashboard.summarize`.
    """

    def __init__(
        self,
        load: Callable[[], DataFrame],
        ttl_seconds: float = SNAPSHOT_TTL_SECONDS,
        clock: Callable[[], float] = time.monotonic,
    ) -> None:
        self._load = load
        self._lifetime = ttl_seconds
        self._clock = clock
        self._snapshot: Snapshot | None = None
        self._scratch: ScratchFolder | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def current(self) -> Snapshot:
        """Return the snapshot, refreshing it if expired. It is readable until the next refresh."""
        now = self._clock()
        if self._snapshot is None or now - self._snapshot.loaded_at >= self._lifetime:
            self.release()
            df = self._load()
            self._scratch = ScratchFolder(df.sparkSession, scoped=False)
            self._snapshot = Snapshot(self._scratch.materialize(df).persist(), now)
        return self._snapshot

    def release(self) -> None:
        """Unpersist the current snapshot and delete its files."""
        if self._snapshot:
            self._snapshot.rows.unpersist()
        if self._scratch:
            self._scratch.remove()
        self._snapshot = self._scratch = None
