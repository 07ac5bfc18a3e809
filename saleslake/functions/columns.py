"""Column helpers for building query plans."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from CSV headers."""
    return col("`" + name.replace("`", "``") + "`")


def computed_once(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so that it is evaluated only once per row.

    Predicate pushdown inlines a column's definition wherever a filter references it, which can
    repeat an expensive parse many times. Spark cannot push such a filter through a generator.
    """
    return explode(array(expr))


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array, sent to the JVM in one call (`F.lit` needs several per element)."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )
