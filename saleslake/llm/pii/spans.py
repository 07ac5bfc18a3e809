"""The personal data of each document, as spans or as redacted text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    get,
    greatest,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from saleslake.functions.columns import computed_once
from saleslake.llm.documents import (
    KEY,
    join_on_expressions,
    doc_id_of,
    key_columns,
    keyed_texts,
    unique_column_name,
)
from saleslake.llm.pii.candidates import KINDS, find_candidate_spans
from saleslake.llm.pii.model import PiiModel
from saleslake.operators.balancing import join_group_aggregates
from saleslake.sources.scratch import materialize


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each input row's `doc_id` and `spans`, sorted by kind (`KINDS` order), then start.

    A span has a `kind`, a `start` and exclusive `end` in code points, the model's `probability`
    and a `certain` flag. `certain` spans are always kept, even if they overlap. Other spans are
    kept if they meet the model's threshold and are not contained in another span; for identical
    offsets, the more probable one is kept. Null text is treated as empty, and null or duplicate
    ids are returned unchanged.
    """
    texts = keyed_texts(docs)
    kind_order = array_position(lit(list(KINDS)), col("kind")).alias("order")
    span_struct = struct(kind_order, "kind", "start", "end", "probability", "certain")
    sorted_spans = array_sort(collect_list(span_struct))
    spans = transform(sorted_spans, lambda span: span.dropFields("order"))
    spans_by_doc = _select_spans(texts, model).groupBy(*KEY).agg(spans.alias("spans"))
    return join_group_aggregates(texts.select(*KEY), spans_by_doc, KEY, "left").select(
        doc_id_of("doc").alias("doc_id"), coalesce("spans", array()).alias("spans")
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span found by `find_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are fully redacted. Null text stays null.
    """
    spans_col = unique_column_name(docs, "cuts")
    chars_col = unique_column_name(docs, "characters")
    outer_spans = _select_spans(keyed_texts(docs), model).where(
        col("end") > col("covered_to")
    )
    clipped_span = struct(greatest("start", "covered_to").alias("start"), "end", "kind")
    spans_by_doc = materialize(
        outer_spans.groupBy(*KEY).agg(
            array_sort(collect_list(clipped_span)).alias(spans_col)
        )
    )

    def render_segment(index: Column) -> Column:
        previous_span = get(spans_col, index - 1)
        next_span = get(spans_col, index)
        start = coalesce(previous_span["end"], lit(0)).cast("int")
        end = coalesce(next_span["start"], size(chars_col)).cast("int")
        placeholder = concat(lit("["), upper(next_span["kind"]), lit("]"))
        return concat_ws("", F.slice(chars_col, start + 1, end - start), placeholder)

    # An array slice costs O(slice length), whereas each substring would scan from the start.
    char_array = when(col(spans_col).isNotNull(), split("text", ""))
    redacted = array_join(
        transform(sequence(lit(0), size(spans_col)), render_segment), ""
    )
    return (
        join_on_expressions(docs, spans_by_doc, key_columns(), "left")
        .withColumn(chars_col, computed_once(char_array))
        .withColumn(
            "text", when(col(spans_col).isNotNull(), redacted).otherwise(col("text"))
        )
        .drop(spans_col, chars_col)
    )


def _select_spans(texts: DataFrame, model: PiiModel) -> DataFrame:
    """Return the spans to keep, with `covered_to` set to the maximum end of the preceding spans."""
    span_window = Window.partitionBy(*KEY).orderBy(
        "start", desc("end"), desc("certain"), desc("probability"), "kind"
    )
    covered_to = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        model.judge(find_candidate_spans(texts))
        .where("selected")
        .withColumn("covered_to", coalesce(covered_to, lit(0)))
        .where(col("certain") | (col("end") > col("covered_to")))
    )
