"""Apply source corrections to stored transactions, which the append-only loads never update."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, struct, substring_index

from saleslake.operators.cleaning import clean_sales
from saleslake.operators.dedup import first_per_key, filter_to_batch_ids
from saleslake.operators.star import UPLOAD_ORDER, Star
from saleslake.schema import HOUR_COLUMNS, SALES_SCHEMA
from saleslake.sources.catalog import register_lake
from saleslake.sources.id_index import IdIndex, LakeIdIndex, id_extent_aggregates
from saleslake.sources.lake import Lake, sale_hour_key, with_hour_columns
from saleslake.sources.partitioned import rebalance_for_write
from saleslake.sources.rewrites import recover_interrupted_rewrites, replace_files
from saleslake.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

_ID_COLUMN = "transaction_id"
# Columns used to match a stored row to an upload. Name and rating changes do not trigger a repair.
_COMPARISON_COLUMNS = ("sold_at", "truck_id", "payment_method_id", "total")


def repair_lake(source: Star, lake: Lake, table: str | None = None) -> int:
    """Replace each stale transaction with its first loadable upload and return the number repaired.

    A transaction is stale if it has loadable uploads and none matches any of its stored rows.
    No ids are added or removed, and a corrected timestamp moves the sale to the matching hourly
    partition. Only partitions that the index lists for the uploaded ids are read, and only those
    containing stale rows are rewritten. A completed or interrupted repair is safe to rerun.
    """
    recover_interrupted_rewrites(lake)
    index = LakeIdIndex(lake).index
    with ScratchFolder(lake.spark) as scratch:
        uploads_df, id_extent = scratch.materialize_measured(
            source.loadable(), **id_extent_aggregates()
        )
        stored_df = scratch.materialize(
            _read_stored_versions(lake, index, uploads_df, id_extent)
        )
        source_versions_df = clean_sales(uploads_df).select(
            _ID_COLUMN, struct(*_COMPARISON_COLUMNS).alias("version")
        )
        matched_ids_df = (
            stored_df.join(source_versions_df.distinct(), [_ID_COLUMN, "version"])
            .select(_ID_COLUMN)
            .distinct()
        )
        stale_df, folder_metrics = scratch.materialize_measured(
            stored_df.join(matched_ids_df, _ID_COLUMN, "left_anti"),
            folders=collect_set("folder"),
        )
        stale_ids_df, id_metrics = scratch.materialize_measured(
            stale_df.select(_ID_COLUMN).distinct(), ids=count("*")
        )
        if folders := sorted(folder_metrics["folders"]):
            first_uploads_df = first_per_key(
                uploads_df.join(stale_ids_df, _ID_COLUMN, "left_semi"),
                [_ID_COLUMN],
                UPLOAD_ORDER,
            )
            index.add(first_uploads_df, hour=sale_hour_key())
            corrected_df = with_hour_columns(
                clean_sales(source.with_uploads(first_uploads_df).joined())
            )
            unchanged_df = lake.read_folders(folders).join(
                stale_ids_df, _ID_COLUMN, "left_anti"
            )
            merged_df = unchanged_df.unionByName(corrected_df, allowMissingColumns=True)
            old_files = [
                key for (key,) in lake.files_in(folders).select("object_key").collect()
            ]
            replace_files(lake, old_files, rebalance_for_write(merged_df, HOUR_COLUMNS))
    if table:
        register_lake(lake, table)
    log.info("Repaired %d transactions of %s", id_metrics["ids"], lake.root.uri)
    return id_metrics["ids"]


def _read_stored_versions(
    lake: Lake, index: IdIndex, uploads_df: DataFrame, id_extent: dict
) -> DataFrame:
    """Return each distinct stored `version` of the uploaded ids, with its partition `folder`."""
    object_key = substring_index("_metadata.file_path", "/", -len(HOUR_COLUMNS) - 1)
    folder = substring_index(object_key, "/", len(HOUR_COLUMNS)).alias("folder")
    sales_df = lake.read_folders(
        lake.folders_of(index.hours_of(uploads_df, id_extent)), SALES_SCHEMA
    )
    versions_df = sales_df.select(
        _ID_COLUMN, struct(*_COMPARISON_COLUMNS).alias("version"), folder
    )
    return filter_to_batch_ids(versions_df, uploads_df, id_extent["id_span"]).distinct()
