"""Scratch directories on shared storage for intermediate data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from saleslake.sources.location import Location
from saleslake.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Stores the fallback temp directory of a local session that has no checkpoint directory.
_LOCAL_FOLDER_SETTING = "saleslake.localScratchDir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the configured checkpoint directory. Only local mode may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = spark.conf.get(_LOCAL_FOLDER_SETTING, None) or tempfile.mkdtemp(
            "-saleslake"
        )
        spark.conf.set(_LOCAL_FOLDER_SETTING, root)
    return Location(spark, root)


class ManagedFolder:
    """A directory with a unique random name. This library never deletes anything else."""

    def __init__(self, parent: Location) -> None:
        self.name = f"work-{uuid.uuid4().hex}"
        self.location = parent / self.name
        self.location.make_folder()

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self.location.storage.cancelDeleteOnExit(self.location.path)
        self.location.storage.delete(self.location.path, True)


class ScratchFolder(ManagedFolder):
    """A directory deleted when its `with` block, its `scratch_scope` or the application exits."""

    def __init__(self, spark: SparkSession, scoped: bool = True) -> None:
        super().__init__(get_checkpoint_root(spark))
        self.location.storage.deleteOnExit(self.location.path)
        if scoped and (scope := _scope.get()):
            scope.callback(self.remove)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def path(self, name: str) -> str:
        """Return the path of `name` inside this directory."""
        return (self.location / name).uri

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write the rows to a scratch table and read it back, truncating their lineage.

        Unlike a cache, the table survives executor loss and gives Spark accurate size statistics
        for deciding whether to broadcast it.
        """
        return write_table(rows, self.path(f"table-{uuid.uuid4().hex}"))

    def materialize_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `materialize`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return (
            self.materialize(rows.observe(observation, *metric_columns)),
            observation.get,
        )


class IterationCheckpoint:
    """Retains only the latest checkpoint of an iterative computation."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`, then delete the previous checkpoint, which `rows` may read from."""
        previous, self._folder = self._folder, ScratchFolder(rows.sparkSession)
        checkpoint_df = self._folder.materialize(rows)
        if previous:
            previous.remove()
        return checkpoint_df


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows backing a returned DataFrame. They last until `scratch_scope` exits."""
    return ScratchFolder(rows.sparkSession).materialize(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every scratch directory that this thread created inside the block.

    Results may read from them, so write or collect results inside the block. Scopes can be nested.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
