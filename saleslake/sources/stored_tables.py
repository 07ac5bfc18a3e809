"""Plain Parquet tables whose updates tolerate crashes and replayed batches."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from saleslake.sources.journal import Journal
from saleslake.sources.location import Location
from saleslake.sources.partitioned import rebalance_for_write, replace_folders
from saleslake.sources.scratch import ManagedFolder, ScratchFolder
from saleslake.sources.tables import write_table


class UpsertTable:
    """A table partitioned by a single column, such as a date or a bucket number.

    A batch rewrites only the affected partitions. Their new contents are staged before the
    overwrite, so an interrupted update is completed by the next one.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, folder_column: str
    ) -> None:
        self._root = Location(spark, root)
        self._schema = schema
        self._folder_column = folder_column
        self._journal = Journal(self._root / "_batches")
        self._pending = self._root / "_pending"

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first batch."""
        return self._read([self._root.uri] if self._root.children() else [])

    def apply(
        self,
        batch_id: str,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with `merge(existing, changes)`, once per batch ID.

        `merge` must not move rows between partitions or leave an affected partition empty.
        """
        for step, details in self._journal.unfinished().items():
            self._publish(step, self._pending / details["saved_as"])
        if self._journal.is_finished(batch_id):
            return

        partition = col(self._folder_column).cast("string")
        with ScratchFolder(self._root.spark) as scratch:
            changes, stats = scratch.materialize_measured(
                changes, folders=collect_set(partition)
            )
            if not stats["folders"]:
                return
            existing = self.read().where(partition.isin(stats["folders"]))
            staged = ManagedFolder(self._pending)
            write_table(
                merge(existing, changes).to(existing.schema),
                staged.location.uri,
                "append",
            )
        self._journal.begin(batch_id, {"saved_as": staged.name})
        self._publish(batch_id, staged.location)
        staged.remove()

    def _publish(self, batch_id: str, staged: Location) -> None:
        df = rebalance_for_write(self._read([staged.uri]), [self._folder_column])
        replace_folders(df, self._root.uri, [self._folder_column])
        self._journal.finish(batch_id)

    def _read(self, paths: list[str]) -> DataFrame:
        return self._root.spark.read.schema(self._schema).parquet(*paths)


class VersionedTable:
    """A table of immutable versions. Readers see the latest committed version.

    A version is a directory of new files plus a manifest, which also lists any earlier directories
    it reuses. Nothing is modified in place, so a failed write never corrupts the current version.
    Directories not referenced by the current manifest may be expired.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = Location(spark, root)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current() is not None

    def read(self) -> DataFrame:
        """Read the current version."""
        manifest = self._manifest()
        reader = self._root.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(
            *((self._root / name).uri for name in manifest["folders"])
        )

    def label(self) -> str | None:
        """Return the label set by the most recent `replace`."""
        return self._manifest()["label"]

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Write the rows as a new version. They may be derived from the current version."""
        self._publish(rows, [], label)

    def extend(self, rows: DataFrame) -> None:
        """Publish a version that appends rows, possibly with new columns, to the current one."""
        manifest, current = self._manifest(), self.read()
        aligned = current.limit(0).unionByName(rows, allowMissingColumns=True)
        if not set(current.dtypes) <= set(aligned.dtypes):
            self.replace(
                current.unionByName(rows, allowMissingColumns=True), manifest["label"]
            )
        else:
            self._publish(aligned, manifest["folders"], manifest["label"])

    def _publish(
        self, rows: DataFrame, reused_dirs: list[str], label: str | None
    ) -> None:
        version = f"v{max(self._numbers(), default=0) + 1}"
        schema = write_table(rows, (self._root / version).uri).schema.jsonValue()
        manifest = {
            "folders": [*reused_dirs, version],
            "schema": schema,
            "label": label,
        }
        (self._root / version / "_COMPLETE").write_text(json.dumps(manifest))

    def _manifest(self) -> dict:
        current = self._current()
        if current is None:
            raise FileNotFoundError(
                f"No complete version of a table at {self._root.uri}"
            )
        if text := (current / "_COMPLETE").read_text():
            return json.loads(text)
        # An empty manifest means the version consists only of its own directory.
        schema = self._root.spark.read.parquet(current.uri).schema.jsonValue()
        return {
            "folders": [current.uri.rpartition("/")[2]],
            "schema": schema,
            "label": None,
        }

    def _numbers(self) -> list[int]:
        return [int(name[1:]) for name in self._root.children() if name[1:].isdecimal()]

    def _current(self) -> Location | None:
        versions = (
            self._root / f"v{number}"
            for number in sorted(self._numbers(), reverse=True)
        )
        return next(
            (version for version in versions if (version / "_COMPLETE").exists()), None
        )
