"""Find candidate spans for email addresses, IP addresses, card numbers and phone numbers.

Four strict generators match the standard formats, and their matches are marked `certain` if they
pass validation. The loose generators favour recall: their matches may overlap and are left to the
model to classify.

The patterns use possessive quantifiers and only start matching at the beginning of a run, so they
take linear time and do not overflow the stack on a megabyte of digits or letters.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    flatten,
    forall,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from saleslake.functions.columns import computed_once
from saleslake.llm.documents import KEY

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 32


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost, non-overlapping matches are candidates for one kind of PII."""

    kind: str
    pattern: str
    strict: bool = False


_EMAIL_LOCAL_PART = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?i: ?@ ?| ?[\[({]at[\])}] ?)"
_DOT = r"(?i: ?[\[({](?:dot|\.)[\])}] ?| dot )"
_FIRST_DIGIT = r"\d(?<!\d\d)"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=True,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", strict=True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", strict=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", strict=True),
    # Email addresses that use non-ASCII letters or are obfuscated against scrapers.
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART}(?:{_AT}|(?i: at )(?={_DOMAIN_LABEL}{_DOT})){_DOMAIN_LABEL}(?:(?:\.|{_DOT}){_DOMAIN_LABEL})++",
    ),
    # Defanged IPv4 addresses, and IPv6 addresses.
    CandidateGenerator(
        "ip", _FIRST_DIGIT + r"\d{0,2}+(?:(?:\.|" + _DOT + r")\d{1,3}+){3}(?!\d)"
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"
    ),
    # Card numbers with a typo, non-standard separators, or an adjacent number.
    CandidateGenerator("card", _FIRST_DIGIT + r"\d{11,18}+(?!\d)"),
    CandidateGenerator(
        "card",
        _FIRST_DIGIT + r"\d{3}(?:(?:[ ._/-]\d{4}){3}|[ .-]\d{6}[ .-]\d{5})(?!\d)",
    ),
    # National phone numbers have no common format, so match seven or more digits in a few groups.
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<!\d)(?=(?:\D{0,2}\d){7})"
        r"\+?\(?\d{1,15}+(?:[ ()./-]{1,2}\d{1,8}+){0,6}+(?!\d)",
    ),
)

# Every generator match contains one of these, so texts without any are scanned only once.
_PREFILTER_PATTERN = r"[0-9@:\[({]| (?i:dot) "


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return the candidate spans in keyed texts, deduplicated across repeated input rows.

    Each candidate has a `kind`, a `start` and exclusive `end` in code points, the matched `value`,
    the context `before` and `after` it, and a `certain` flag.
    """

    def extract_matches(generator_id: int, generator: CandidateGenerator) -> Column:
        matches = regexp_extract_all("text", lit(generator.pattern), 0)
        # Split on the pattern to get the gaps between matches; their lengths give the offsets.
        matches_and_gaps = transform(
            array(matches),
            lambda values: struct(
                values.alias("values"),
                when(size(values) > 0, split("text", generator.pattern)).alias("gaps"),
            ),
        )
        return flatten(
            transform(
                matches_and_gaps,
                lambda segments: _build_candidate_structs(
                    segments, generator_id, generator
                ),
            )
        )

    candidates = concat(
        *(
            extract_matches(generator_id, generator)
            for generator_id, generator in enumerate(GENERATORS)
        )
    )
    match_window = Window.partitionBy(*KEY, "generator").orderBy("number")
    return (
        texts.where(col("text").rlike(_PREFILTER_PATTERN))
        .select(*KEY, computed_once(candidates).alias("found"))
        .select(*KEY, inline("found"))
        .distinct()
        .repartition(*KEY)
        .withColumn("end", F.sum(col("gap") + length("value")).over(match_window))
        .withColumn("start", col("end") - length("value"))
        .withColumn("certain", col("strict") & passes_check(col("kind"), col("value")))
        .select(*KEY, "kind", "start", "end", "value", "before", "after", "certain")
    )


def extract_digits(value: Column) -> Column:
    """Strip everything except ASCII digits from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def weight_digit(character: Column, position: Column) -> Column:
        weighted = (F.ascii(character) - ord("0")) * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10


def passes_check(kind: Column, value: Column) -> Column:
    """Validate IP octets (at most 255), card length and checksum, or phone length (9-15 digits)."""
    digits = extract_digits(value)
    octets = regexp_extract_all(value, lit("[0-9]+"), 0)
    is_valid_ip = forall(
        octets, lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4].|1..|.?.?)$")
    )
    is_valid_card = when(
        length(digits).between(13, 19), luhn_remainder(digits) == 0
    ).otherwise(False)
    return (
        when(kind == "ip", is_valid_ip)
        .when(kind == "card", is_valid_card)
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _build_candidate_structs(
    segments: Column, generator_id: int, generator: CandidateGenerator
) -> Column:
    return transform(
        segments["values"],
        lambda value, index: struct(
            lit(generator_id).alias("generator"),
            index.alias("number"),
            lit(generator.kind).alias("kind"),
            lit(generator.strict).alias("strict"),
            value.alias("value"),
            length(segments["gaps"][index]).alias("gap"),
            right(segments["gaps"][index], lit(CONTEXT_CHARACTERS)).alias("before"),
            left(segments["gaps"][index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
        ),
    )
