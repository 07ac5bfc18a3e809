"""Format and context features for classifying PII candidates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from saleslake.llm.pii.candidates import KINDS, extract_digits, passes_check

# Keyword prefixes that indicate each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": "e-?mail|mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|host|client|server|login|addr|adress|direcci",
    "card": "card|visa|mastercard|amex|credit|debit|paid|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|tel|tél|call|mobil|cell|fax|dial|handy|ruf|appel|llam|móvil",
}
# Keyword prefixes that indicate a non-PII number, and units that follow a quantity.
OTHER_CUES = (
    "order|invoice|serial|isbn|tracking|ticket|version|release|build|section|page|total|price|"
    "timestamp|part|ref|bestell|rechnung|commande|factur|pedido"
)
UNITS = "usd|eur|gbp|dollars|euros|bytes|kb|mb|km|kg|ms|people|units|items|views"
_DATE = r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)"


def features() -> dict[str, Column]:
    """Build numeric feature columns from a candidate's `kind`, `value`, `before` and `after`."""
    kind, value = col("kind"), col("value")
    before = lower("before")
    after = lower("after")
    digits = extract_digits(value)
    group_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda group: length(group)
    )
    cue_matches = (
        when(kind == name, before.rlike(rf"(?<!\p{{L}})(?:{CUES[name]})"))
        for name in KINDS
    )
    feature_columns = {
        **{f"is_{name}": kind == name for name in KINDS},
        "length": length(value),
        "digits": length(digits),
        "first_digit": F.ascii(digits),
        "different_digits": size(array_distinct(split(digits, ""))),
        "groups": size(group_lengths),
        "first_group": get(group_lengths, 0),
        "last_group": try_element_at(group_lengths, lit(-1)),
        "longest_group": array_max(group_lengths),
        "shortest_group": array_min(group_lengths),
        "dots": regexp_count(value, lit(r"\.")),
        "colons": regexp_count(value, lit(":")),
        "has_double_colon": value.contains("::"),
        "has_plus": value.startswith("+"),
        "has_brackets": value.rlike(r"[\[({]"),
        "passes_check": passes_check(kind, value),
        "is_date": value.rlike(_DATE),
        "ends_as_domain": value.rlike(r"[^\p{L}\p{N}]\p{L}{2,12}$"),
        "ends_as_file": value.rlike(r"(?i)\.(?:png|jpe?g|gif|svg|webp|css|js)$"),
        "glued_left": before.rlike(r"(?:[\p{L}\p{N}]|\p{N}[.,:-])\z"),
        "glued_right": after.rlike(r"^(?:[\p{L}\p{N}]|[.,:-]\p{N})"),
        "own_cue": coalesce(*cue_matches),
        "other_cue": before.rlike(rf"(?<!\p{{L}})(?:{OTHER_CUES})|[$€£] ?\z"),
        "unit_follows": after.rlike(rf"^ ?(?:{UNITS})(?!\p{{L}})"),
    }
    return {
        name: coalesce(column.cast("double"), lit(0.0))
        for name, column in feature_columns.items()
    }
