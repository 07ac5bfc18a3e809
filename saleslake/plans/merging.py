"""Merge newly cleaned batches into the stored cleaned data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from saleslake.operators.dedup import first_per_key, id_span, drop_existing_transactions
from saleslake.schema import SALES_COLUMNS
from saleslake.sources.scratch import ScratchFolder
from saleslake.sources.stored_tables import VersionedTable

_DEDUPLICATED_MARKER = "one row per transaction"


def merge_sales(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Union two sets of cleaned sales and deduplicate by transaction id.

    Existing rows take precedence, then the earliest extract, then the smallest values. Columns are
    aligned by name. `origin` records whether a row first came from the `lake` or an `extract`, and
    is preserved in later merges. Without an id column, sales are appended without deduplication.
    """
    if "origin" not in existing_df.columns:
        existing_df = existing_df.withColumn("origin", lit("lake"))
    merged_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
        batch_df.withColumns({"origin": lit("extract"), "_is_new": lit(True)}),
        allowMissingColumns=True,
    )
    if "transaction_id" in merged_df.columns:
        merged_df = first_per_key(
            merged_df, ["transaction_id"], ["_is_new", "extracted_at", *SALES_COLUMNS]
        )
    return merged_df.drop("_is_new")


def merge_batch(table: VersionedTable, batch_df: DataFrame) -> None:
    """Merge a cleaned batch into the table atomically. A failure leaves the table unchanged.

    Only the first merge rewrites existing rows. After that they are deduplicated and take
    precedence over any batch, so a merge looks up the batch's ids and appends a folder containing
    only the new transactions.
    """
    existing_df = table.read() if table.exists() else batch_df.where(lit(False))
    has_ids = (
        "transaction_id" in existing_df.columns and "transaction_id" in batch_df.columns
    )
    if not (table.exists() and has_ids and table.label() == _DEDUPLICATED_MARKER):
        table.replace(
            merge_sales(existing_df, batch_df),
            _DEDUPLICATED_MARKER if has_ids else None,
        )
        return
    with ScratchFolder(batch_df.sparkSession) as scratch:
        deduped_df = merge_sales(existing_df.limit(0), batch_df)
        deduped_df, metrics = scratch.materialize_measured(deduped_df, span=id_span())
        new_df = scratch.materialize(
            drop_existing_transactions(deduped_df, existing_df, metrics["span"])
        )
        if not new_df.isEmpty():
            table.extend(new_df)
