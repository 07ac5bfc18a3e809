"""Ingest rows from the landing zone into tables, exactly once across restarts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from saleslake.functions.money import revenue
from saleslake.operators.cleaning import clean_extracts, dropped_rows
from saleslake.operators.star import Star
from saleslake.plans.loads import append_new_sales
from saleslake.sources.lake import Lake
from saleslake.streaming.landing import Landing, run_available, run_batches

log = logging.getLogger(__name__)


def ingest_uploads(
    landing: Landing,
    trucks: DataFrame,
    payment_methods: DataFrame,
    lake: Lake,
    checkpoint: str,
) -> None:
    """Load the uploads delivered since the last run. Keep the checkpoint outside the lake.

    Transactions are deduplicated against the lake itself, so replaying a batch is idempotent.
    There is no watermark, so late-arriving sales are never dropped.
    """

    def load_batch(uploads: DataFrame, batch_id: int) -> None:
        counts = append_new_sales(Star(uploads, trucks, payment_methods), lake)
        log.info("Ingested batch %d: %s", batch_id, counts)

    run_batches(landing.stream(), load_batch, checkpoint)


class ExtractCleaner:
    """Cleans staged batches as they arrive and quarantines the rejected rows.

    Both tables are Spark file sinks, whose metadata logs guarantee exactly-once output.
    """

    def __init__(self, landing: Landing, root: str) -> None:
        self._spark = landing.spark
        self._folder = root
        extracts = landing.stream()
        self._outputs = {
            "cleaned": clean_extracts(extracts),
            "quarantine": dropped_rows(extracts),
        }

    def run(self) -> None:
        """Process the batches delivered since the last run."""
        run_available(
            {
                f"{self._folder}/checkpoints/{name}": df.writeStream.format(
                    "parquet"
                ).option("path", f"{self._folder}/{name}")
                for name, df in self._outputs.items()
            }
        )

    def cleaned(self) -> DataFrame:
        """Return the cleaned sales written so far."""
        return self._read("cleaned")

    def quarantine(self) -> DataFrame:
        """Return the rows rejected so far, with their original values."""
        return self._read("quarantine")

    def batch_totals(self) -> DataFrame:
        """Return valid and rejected row counts, and the valid rows' revenue, per `extracted_at`."""
        valid = self.cleaned().withColumn("kept", lit(True))
        rejected = self.quarantine().select("extracted_at", lit(False).alias("kept"))
        batches = valid.unionByName(rejected, allowMissingColumns=True).groupBy(
            "extracted_at"
        )
        return batches.agg(
            count_if("kept").alias("rows_kept"),
            count_if(~col("kept")).alias("rows_dropped"),
            revenue(),
            count_if("has_card_reader").alias("reader_rows"),
        )

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(self._outputs[name].schema).parquet(
            f"{self._folder}/{name}"
        )
