"""Replace data files of the lake so that a crash at any point loses and doubles no row.

The new files are first written aside. The journal then names the old and the new ones, and from
there on the swap consists of renames that a later run can repeat. Files that were appended in the
meantime are not named, and so are not touched.

No sale is ever deleted: the replaced files are kept in `_superseded`, one folder per rewrite.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from saleslake.schema import HOUR_COLUMNS
from saleslake.sources.journal import Journal
from saleslake.sources.lake import Lake, parse_partition_values, folder_of
from saleslake.sources.partitioned import append_to_folders
from saleslake.sources.scratch import ManagedFolder

log = logging.getLogger(__name__)

_CONCURRENT_DAYS = 8


@dataclass(frozen=True)
class RewriteResult:
    """How many rows a rewrite wrote, and the keys of their files."""

    rows: int
    files: list[str]


def replace_files(
    lake: Lake, old_files: Sequence[str], rows: DataFrame
) -> RewriteResult:
    """Put rows in the place of files, which are named by their keys below the lake's root.

    The rows carry their folder columns, and each of their partitions gives one file per hour.
    """
    staging = ManagedFolder(lake.root / "_rewrites")
    try:
        written = append_to_folders(rows, staging.location.uri, HOUR_COLUMNS)
        lake.record_columns(rows.schema)
    except Exception:
        staging.remove()
        raise
    files = {
        "old": list(old_files),
        "new": staging.location.glob("year=*/*/*/*/*.parquet"),
    }
    _journal(lake).begin(staging.name, files)
    swap_files(lake, staging.name, files)
    staging.remove()
    return RewriteResult(written, files["new"])


def recover_interrupted_rewrites(lake: Lake) -> None:
    """Finish the swaps that earlier runs began. Jobs that rely on the lake's rows call it first."""
    for name, files in _journal(lake).unfinished().items():
        log.warning("Completing the interrupted rewrite %s of %s", name, lake.root.uri)
        swap_files(lake, name, files)


def swap_files(lake: Lake, name: str, files: dict[str, list[str]]) -> None:
    """Do whichever renames of a journalled rewrite are still to be done, a day at a time."""
    staging = lake.root / "_rewrites" / name
    superseded = lake.root / "_superseded" / name
    superseded.make_folder()
    days = defaultdict(lambda: {"old": [], "new": []})
    for side, keys in files.items():
        for key in keys:
            days[parse_partition_values(folder_of(key))[:3]][side].append(key)

    def swap_day(day: dict[str, list[str]]) -> None:
        for key in day["old"]:
            if (old := lake.root / key).exists():
                old.rename(superseded / key.replace("/", "+"))
        for key in day["new"]:
            if (new := staging / key).exists():
                (lake.root / folder_of(key)).make_folder()
                new.rename(lake.root / key)

    with ThreadPoolExecutor(_CONCURRENT_DAYS) as pool:
        list(pool.map(swap_day, days.values()))
    _journal(lake).finish(name)


def _journal(lake: Lake) -> Journal:
    return Journal(lake.root / "_rewrites")
