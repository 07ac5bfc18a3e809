"""Resample sources to target mixture weights, with a cap on epochs per source.

Targets are computed by capped water-filling. Each source is repeated for its full epochs, and the
final partial epoch is sampled with a seeded hash. The plan is a DataFrame with one row per source,
so it scales to any number of sources, and applying it requires no shuffle by document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from saleslake.llm.documents import (
    join_on_expressions,
    key_columns,
    unique_column_name,
    text_or_empty,
)
from saleslake.operators.cumulative import with_running_total
from saleslake.operators.ranking import with_position
from saleslake.sources.scratch import ScratchFolder, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `size`, and a `fingerprint` of its id and text."""
    derived_cols = size.cast("long").alias("size"), _fingerprint().alias("fingerprint")
    return materialize(docs.select("doc_id", "source", *derived_cols))


def word_sizes(docs: DataFrame) -> DataFrame:
    """Return `document_sizes` measured in words. Null text has zero words."""
    return document_sizes(docs, regexp_count(text_or_empty(), lit(WORD_PATTERN)))


def cyclic_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign the weights in `cycle` to sources round-robin, in code point order with nulls last."""
    ranked = with_position(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight_index = ((col("position") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(cycle), weight_index).alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute each source's `source_size`, `target`, full `epochs` and sampling `cutoff`.

    `sizes` comes from `document_sizes`, and `weights` has `source` and `weight` columns. The budget
    is `budget_fraction` times the total size and is allocated by weight. Each target is capped at
    `max_epochs` times the source size. Any excess is redistributed to the other sources, or left
    unused once all are capped. Documents are never split, so a source misses its target by at most
    half of one document.

    Null is treated as a regular source. Sources with no positive weight or no words get nothing.
    Rows in a source with the same id and text all count towards its size, but are sampled together.
    Other rows are sampled individually, even with a null id. For a given seed, the result is
    deterministic regardless of partitioning.
    """
    if budget_fraction < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be positive"
        )
    sizes = sizes.select(
        _source_key().alias("key"),
        _sampling_hash(lit(seed), col("fingerprint")).alias("draw"),
        coalesce("size", lit(0)).alias("size"),
    )
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    totals = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    weighted = totals.join(weights, "key", "left").withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    with ScratchFolder(sizes.sparkSession) as scratch:
        sources, metrics = scratch.materialize_measured(
            weighted, size=F.sum("source_size")
        )
        cap = col("source_size") * float(max_epochs)
        size_per_weight = _solve_size_per_weight(
            sources, cap, budget_fraction * (metrics["size"] or 0)
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = sources.withColumn(
            "target", least(cap, col("weight") * size_per_weight)
        )
        targets = targets.withColumn("epochs", epochs)
        plan = targets.join(_sampling_cutoffs(sizes, targets), "key", "left").select(
            col("key")[0].alias("source"), "source_size", "target", "epochs", "cutoff"
        )
        return materialize(plan.withColumn("seed", lit(seed)))


def with_repeats(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the planned `source_size`, `target` and `repeats` to the output of `document_sizes`."""
    joined, plan_col = _with_plan(sizes, plan)
    source_cols = {field: col(plan_col)[field] for field in ("source_size", "target")}
    repeats = _repeat_count(col(plan_col), col("fingerprint"))
    return joined.withColumns({**source_cols, "repeats": repeats}).drop(plan_col)


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row, unchanged, as many times as the plan specifies."""
    joined, plan_col = _with_plan(docs, plan)
    copies = array_repeat(
        lit(True), _repeat_count(col(plan_col), _fingerprint()).cast("int")
    )
    return joined.withColumn(plan_col, explode(copies)).drop(plan_col)


def _source_key() -> Column:
    """Wrap `source` in an array to make a null-safe join key."""
    return array("source")


def _fingerprint() -> Column:
    return xxhash64(*key_columns().values())


def _sampling_hash(seed: Column, fingerprint: Column) -> Column:
    """Return a document's seeded sampling hash, uniform over the non-negative 63-bit integers."""
    return shiftrightunsigned(xxhash64(seed.cast("long"), fingerprint), 1)


def _solve_size_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the size per unit of weight at which capped and uncapped sources exhaust the budget.

    Each iteration clamps the sources that reach their cap and redistributes the remaining budget
    among the rest. The value increases monotonically and converges once no more sources are capped.
    """
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_estimate = (
            (budget - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's highest sampling hash that brings its partial epoch closer to target."""
    remaining_size = col("target") - col("epochs") * col("source_size")
    partial_epochs = targets.select(
        "key", "rows", remaining_size.alias("wanted")
    ).where("wanted > 0")
    candidates = (
        sizes.groupBy("key", "draw")
        .agg(F.sum("size").alias("size"))
        .join(partial_epochs, "key")
    )
    # Split a source of n rows into sqrt(n) blocks, so a task sees only about sqrt(n) of its rows.
    block = floor(col("draw") / 2.0**63 * sqrt("rows"))
    running_totals = with_running_total(candidates, ["key"], "draw", "size", block)
    sampled = running_totals.where(
        col("running_total") - col("size") / 2 <= col("wanted")
    )
    return sampled.groupBy("key").agg(F.max("draw").alias("cutoff"))


def _with_plan(docs: DataFrame, plan: DataFrame) -> tuple[DataFrame, str]:
    plan_col = unique_column_name(docs, "plan")
    plan_lookup = plan.select(
        _source_key().alias("key"), struct(*plan.columns).alias(plan_col)
    )
    return join_on_expressions(docs, plan_lookup, {"key": _source_key()}), plan_col


def _repeat_count(plan: Column, fingerprint: Column) -> Column:
    is_sampled = _sampling_hash(plan["seed"], fingerprint) <= plan["cutoff"]
    return plan["epochs"] + when(is_sampled, 1).otherwise(0)
