"""Transaction id index whose lookup cost scales with the batch size, not the full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    raise_error,
    shiftright,
)

from saleslake.operators.dedup import (
    id_span,
    filter_to_batch_ids,
    drop_existing_transactions,
)
from saleslake.schema import SALES_SCHEMA
from saleslake.sources.journal import new_step_name
from saleslake.sources.lake import Lake, partition_hour_key, sale_hour_key
from saleslake.sources.location import Location
from saleslake.sources.partitioned import append_to_folders, rebalance_for_write

# Ids are bucketed in ranges of about four million. Bucket numbers wrap around, so that sparse ids
# cannot each create a partition.
_RANGE_BITS = 22
_FOLDERS = 4096
# Each batch adds a file to every partition it touches. Small files are compacted above this count.
MAX_SMALL_FILES = 32
_SMALL_FILE_BYTES = 8 << 20
_ENTRIES = "transaction_id bigint, batch_no bigint, hour bigint"


def _id_bucket() -> Column:
    shifted = shiftright(col("transaction_id").cast("bigint"), _RANGE_BITS)
    return pmod(shifted, lit(_FOLDERS)).cast("int")


def id_extent_aggregates() -> dict[str, Column]:
    """Return aggregates for a batch's id buckets and id span, used to prune `IdIndex` lookups."""
    return {"id_ranges": collect_set(_id_bucket()), "id_span": id_span()}


class IdIndex:
    """Sorted transaction ids partitioned by id range, each with its batch number and hour."""

    def __init__(self, root: Location) -> None:
        self._root = root

    def is_empty(self) -> bool:
        """Return whether the index has no entries."""
        return not self._root.glob("id_range=*")

    def add(
        self, rows: DataFrame, batch_no: int = 0, hour: Column | None = None
    ) -> None:
        """Index the rows' ids. Pass `hour` to support `hours_of`. Duplicates are harmless."""
        fields = {
            "transaction_id": col("transaction_id"),
            "batch_no": batch_no,
            "hour": hour,
        }
        entry_cols = [
            lit(value).cast("bigint").alias(name) for name, value in fields.items()
        ]
        self._write(rows.select(entry_cols).dropna(subset="transaction_id"))

    def unknown(
        self, batch: DataFrame, extent: dict, before_batch: int | None = None
    ) -> DataFrame:
        """Drop rows already indexed (before `before_batch`, if set), given their id extent."""
        entries = self._entries_near(extent)
        if before_batch is not None:
            entries = entries.where(col("batch_no") < before_batch)
        return drop_existing_transactions(batch, entries, extent["id_span"])

    def hours_of(self, batch: DataFrame, extent: dict) -> list[int]:
        """Return all hours indexed for the batch's ids, given its `id_extent_aggregates` values."""
        entries = filter_to_batch_ids(
            self._entries_near(extent), batch, extent["id_span"]
        )
        hour = coalesce(
            "hour", raise_error("The index has ids without an hour; reindex")
        )
        return entries.agg(collect_set(hour)).first()[0]

    def _entries_near(self, extent: dict) -> DataFrame:
        folders = (self._root / f"id_range={bucket}" for bucket in extent["id_ranges"])
        folders = [folder for folder in folders if folder.exists()]
        self._merge_files(list(filter(_needs_compaction, folders)))
        return self._read(folders)

    def _merge_files(self, folders: list[Location]) -> None:
        """Compact partitions, writing new files before archiving old ones so no ids are missed."""
        small_files = [
            (folder, name) for folder in folders for name in folder.children()
        ]
        if small_files:
            self._write(self._read(folders))
            superseded_dir = self._root / "_superseded" / new_step_name()
            superseded_dir.make_folder()
            for i, (folder, name) in enumerate(small_files):
                (folder / name).rename(superseded_dir / f"{i}-{name}")

    def _read(self, folders: list[Location]) -> DataFrame:
        return self._root.spark.read.schema(_ENTRIES).parquet(
            *(folder.uri for folder in folders)
        )

    def _write(self, entries: DataFrame) -> None:
        bucketed = rebalance_for_write(
            entries.withColumn("id_range", _id_bucket()), ["id_range"]
        )
        sorted_entries = bucketed.sortWithinPartitions("id_range", "transaction_id")
        append_to_folders(sorted_entries, self._root.uri, ["id_range"])


def _needs_compaction(folder: Location) -> bool:
    excess_files = len(folder.children()) - MAX_SMALL_FILES
    return excess_files > 0 and excess_files > folder.size() // _SMALL_FILE_BYTES


class LakeIdIndex:
    """Index of all transaction ids in a lake, synchronized on initialization.

    Every append adds an entry to the lake's `arrivals` journal before writing. A load records its
    partitions immediately, and a plain append records them on completion. Those partitions are
    scanned for ids. If an entry lacks them because its writer crashed, the index is rebuilt.
    Rewrites preserve ids and need no entry, but one that changes a sale's hour indexes it first.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        folder = lake.root / "_ids"
        pending = lake.arrivals.unfinished().values()
        versions = [
            name for name in folder.children() if (folder / name / "_COMPLETE").exists()
        ]
        if versions and all("folders" in entry for entry in pending):
            self.index = IdIndex(folder / versions[-1])
            pending_folders = sorted(
                {name for entry in pending for name in entry["folders"]}
            )
            self._enter(
                [name for name in pending_folders if (lake.root / name).exists()]
            )
        else:
            new_version_dir = folder / f"{len(folder.children()):06}-{new_step_name()}"
            self.index = IdIndex(new_version_dir)
            self._enter(lake.hour_folders())
            (new_version_dir / "_COMPLETE").write_text("")
        self._close_notes()

    def append(self, sales: DataFrame, ids: DataFrame, hours: list[int]) -> int:
        """Append `sales` to the lake and index them using `ids`, which is cheaper to read."""
        rows_written = self._lake.append(sales, hours)
        self.index.add(ids, hour=sale_hour_key())
        self._close_notes()
        return rows_written

    def _enter(self, folders: list[str]) -> None:
        if folders:
            self.index.add(
                self._lake.read_folders(folders, SALES_SCHEMA),
                hour=partition_hour_key(),
            )

    def _close_notes(self) -> None:
        for step_name in self._lake.arrivals.unfinished():
            self._lake.arrivals.finish(step_name)


def reindex(lake: Lake) -> None:
    """Rebuild the index after an external tool has added or removed data files."""
    lake.arrivals.begin(new_step_name(), {})
    LakeIdIndex(lake)
