"""Landing zone source and execution helpers for the streaming jobs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from saleslake.functions.times import TimeRange
from saleslake.schema import UPLOAD_SCHEMA
from saleslake.sources.location import Location


@dataclass(frozen=True)
class Landing:
    """A directory that receives Parquet files with a declared schema.

    Files are processed oldest first. `max_files_per_batch` splits a large backlog into
    micro-batches.
    """

    spark: SparkSession
    folder: str
    schema: StructType = UPLOAD_SCHEMA
    max_files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        """Read the landing zone as a streaming DataFrame, even if no files have arrived yet."""
        Location(self.spark, self.folder).make_folder()
        reader = self.spark.readStream.schema(self.schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        """Append `df` to the landing zone as new Parquet files."""
        df.write.parquet(self.folder, mode="append")

    def replay(
        self, history_df: DataFrame, arrival_col: str, num_batches: int
    ) -> Iterator[TimeRange]:
        """Write historical rows in batches by arrival time, yielding each batch's time range.

        `arrival_col` must be non-null. Batches are roughly equal in size, and rows with the same
        arrival time stay in the same batch. Run a job after each yield to backfill its tables.
        """
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            quantiles
            and history_df.agg(percentile_approx(arrival_col, quantiles, 100)).first()[
                0
            ]
        )
        for start, end in pairwise([None, *sorted(set(boundaries or [])), None]):
            time_range = TimeRange(start, end)
            self.deliver(history_df.where(time_range.holds(col(arrival_col))))
            yield time_range


def run_available(writers: dict[str, DataStreamWriter]) -> None:
    """Run streaming queries, keyed by checkpoint location, until all available data is processed.

    The next run resumes from the checkpoint. On failure, all queries are stopped and the
    exception propagates.
    """
    queries = []
    try:
        for checkpoint_dir, writer in writers.items():
            queries.append(
                writer.trigger(availableNow=True).start(
                    checkpointLocation=checkpoint_dir
                )
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
) -> None:
    """Pass each micro-batch of new or updated rows to `process_batch`, which must be idempotent."""
    run_available(
        {
            checkpoint_dir: stream_df.writeStream.outputMode("update").foreachBatch(
                process_batch
            )
        }
    )
