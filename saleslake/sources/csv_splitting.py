"""Split CSV files into records without reading a whole file in a single task.

Spark cannot split multiline CSV files. However, whether a line starts a record depends only on the
quote state: whether a quoted field is open. Each line, and so each split, preserves, toggles or
sets that state. Windows compute it within each split, and one summary row per split propagates it.

A quote opens a field only at the start of the field, and only if a later line closes it properly.
A stray or unclosed quote therefore corrupts only its own line.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from saleslake.functions.csv_fields import closes_open_field, opens_field
from saleslake.sources.scratch import ScratchFolder, materialize

_SPLIT_KEY = ["file_name", "split"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV of any schema as (`file_name`, `record_no`, `record_text`) rows, numbered from 0."""
    with ScratchFolder(spark) as scratch:
        lines = scratch.materialize(_read_lines(spark, path))
        lines = scratch.materialize(_with_split_quote_state(lines, scratch))
        numbered = lines.join(
            scratch.materialize(_compute_split_offsets(lines)), _SPLIT_KEY
        ).select(
            "file_name",
            (col("records_before") + _record_start_count() - 1).alias("record_no"),
            (_is_inside_quotes(col("starts_inside")) | col("flips")).alias("is_part"),
            "split",
            "line_no",
            "line",
        )
        sorted_lines = array_sort(collect_list(struct("split", "line_no", "line")))[
            "line"
        ]
        multiline_records = numbered.where("is_part").groupBy("file_name", "record_no")
        records = multiline_records.agg(
            array_join(sorted_lines, "\n").alias("line")
        ).unionByName(
            numbered.where(~col("is_part")).select("file_name", "record_no", "line")
        )
        record_text = regexp_replace("line", r"\r\z", "").alias("record_text")
        return materialize(records.select("file_name", "record_no", record_text))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
        opens_field(col("value")).alias("opens"),
        closes_open_field(col("value")).alias("closes"),
    )


def _with_split_quote_state(lines: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Add each line's state transition, prior quote state and running record counts per split."""
    first_close = min_by("closes", when(col("closes").isNotNull(), col("line_no")))
    splits = lines.groupBy(_SPLIT_KEY).agg(first_close.alias("closes"))
    reverse_file_window = Window.partitionBy("file_name").orderBy(desc("split"))
    splits = splits.select(
        *_SPLIT_KEY, _nearest_close(reverse_file_window).alias("closed_later")
    )

    reverse_split_window = Window.partitionBy(_SPLIT_KEY).orderBy(desc("line_no"))
    is_closed = coalesce(
        _nearest_close(reverse_split_window), "closed_later", lit(False)
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("line_no")
    transitions = (
        lines.join(scratch.materialize(splits), _SPLIT_KEY).withColumn(
            "flips", col("opens") & is_closed
        )
        # A line whose end state is independent of its start state resets the state first.
        .withColumn("resets", col("flips") == col("closes").isNull())
    )
    return _with_quote_state(transitions, split_window).withColumns(
        {
            "begun_if_outside": count_if(~_is_inside_quotes(lit(False))).over(
                split_window
            ),
            "begun_if_inside": count_if(~_is_inside_quotes(lit(True))).over(
                split_window
            ),
        }
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's initial state (`starts_inside`) and record offset (`records_before`)."""
    file_window = Window.partitionBy("file_name").orderBy("split")
    end_state = (col("inside") & ~col("resets")) != col("flips")
    splits = lines.groupBy(_SPLIT_KEY).agg(
        bool_or("resets").alias("resets"),
        max_by(end_state, "line_no").alias("flips"),
        *(F.max(name).alias(name) for name in ("begun_if_outside", "begun_if_inside")),
    )
    return (
        _with_quote_state(splits, file_window)
        .withColumnRenamed("inside", "starts_inside")
        .withColumn(
            "records_before",
            F.sum(_record_start_count()).over(file_window) - _record_start_count(),
        )
        .select(*_SPLIT_KEY, "starts_inside", "records_before")
    )


def _nearest_close(reverse_window: WindowSpec) -> Column:
    return last("closes", ignorenulls=True).over(_preceding_rows_window(reverse_window))


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `inside` (state before each row, starting unquoted) and `settled` (any prior reset)."""
    preceding = _preceding_rows_window(window)
    flips_at_last_reset = F.max(when(col("resets"), col("flipped"))).over(preceding)
    return transitions.withColumn(
        "flipped", count_if("flips").over(preceding)
    ).withColumns(
        {
            "inside": (col("flipped") - coalesce(flips_at_last_reset, lit(0))) % 2 == 1,
            "settled": flips_at_last_reset.isNotNull(),
        }
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_inside_quotes(split_starts_inside: Column) -> Column:
    return col("inside") != (split_starts_inside & ~col("settled"))


def _record_start_count() -> Column:
    return when(col("starts_inside"), col("begun_if_inside")).otherwise(
        col("begun_if_outside")
    )
