"""The source star schema: uploaded sales, trucks and payment methods.

These joins use no broadcast hints, because the truck dimension grows with the data. Spark
broadcasts a dimension while it is below the size threshold. Above that it uses a shuffle join,
and adaptive query execution splits the skewed partition of a high-volume truck.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from saleslake.functions.columns import column
from saleslake.operators.dedup import first_per_key
from saleslake.schema import REQUIRED_COLUMNS, SALES_COLUMNS

# Deduplication keeps the first upload of each transaction in this sort order.
UPLOAD_ORDER = ("uploaded_at", "sold_at", "total", "truck_id", "payment_method_id")

ORPHANED = "orphaned"
INCOMPLETE = "incomplete"
LOADABLE = "loadable"


@dataclass(frozen=True)
class Star:
    """The source fact table and its two dimensions. Keys are unique within each dimension."""

    uploads: DataFrame
    trucks: DataFrame
    payment_methods: DataFrame

    def with_uploads(self, uploads_df: DataFrame) -> "Star":
        """Return a copy with the given uploads and the same dimensions."""
        return replace(self, uploads=uploads_df)

    def where(self, condition: Column) -> "Star":
        """Filter the uploads before any join so that the predicate is pushed down to the source."""
        return self.with_uploads(self.uploads.where(condition))

    def joined(self) -> DataFrame:
        """Join each upload to its truck and payment method, dropping orphaned uploads."""
        df = self.uploads.join(self.trucks, "truck_id")
        df = df.join(self.payment_methods, "payment_method_id")
        known_cols = [name for name in SALES_COLUMNS if name in df.columns]
        return df.select(
            *known_cols,
            *(column(name) for name in df.columns if name not in known_cols)
        )

    def has_sales(self) -> bool:
        """Return whether `joined` has any rows.

        When a dimension is too large to broadcast, the join shuffles all uploads before returning
        a row. One upload with matching keys is enough, so the join runs only if the first upload
        is orphaned.
        """
        dimensions = {
            "truck_id": self.trucks,
            "payment_method_id": self.payment_methods,
        }
        first_upload = self.uploads.select(*dimensions).first()
        if first_upload is None:
            return False
        has_matching_keys = all(
            dimension_df.select(key).where(col(key) == first_upload[key]).collect()
            for key, dimension_df in dimensions.items()
        )
        return has_matching_keys or not self.joined().isEmpty()

    def loadable(self) -> DataFrame:
        """Return uploads with an id, a time and a match in both dimensions, keeping duplicates."""
        return (
            self.uploads.dropna(subset=REQUIRED_COLUMNS)
            .join(self.trucks, "truck_id", "left_semi")
            .join(self.payment_methods, "payment_method_id", "left_semi")
        )

    def first_uploads(self) -> DataFrame:
        """Return the first loadable upload of each transaction.

        Dimension columns are not joined yet, which keeps long strings out of the shuffle.
        """
        return first_per_key(self.loadable(), ["transaction_id"], UPLOAD_ORDER)

    def triaged(self) -> DataFrame:
        """Return `first_uploads` plus counts of all other uploads, in a single scan.

        Rows whose `_outcome` is LOADABLE are first uploads. ORPHANED and INCOMPLETE uploads are
        each aggregated into one summary row. `_copies` is the number of uploads a row represents.
        """
        trucks_df = self.trucks.select("truck_id", lit(True).alias("_truck"))
        methods_df = self.payment_methods.select(
            "payment_method_id", lit(True).alias("_method")
        )
        outcome = (
            when(isnull("_truck") | isnull("_method"), ORPHANED)
            .when(isnull("transaction_id") | isnull("sold_at"), INCOMPLETE)
            .otherwise(LOADABLE)
        )
        classified_df = (
            self.uploads.join(trucks_df, "truck_id", "left")
            .join(methods_df, "payment_method_id", "left")
            .withColumn("_outcome", outcome)
            .withColumn(
                "transaction_id", when(outcome == LOADABLE, col("transaction_id"))
            )
            .drop("_truck", "_method")
        )
        return first_per_key(
            classified_df, ["transaction_id", "_outcome"], UPLOAD_ORDER, "_copies"
        )
