"""Synthetic test documents: text in artificial languages, near-duplicates, and edge-case rows."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "sk ra nd ul fj or th ei gr im ør va",
    "south": "la mi ño ce ro ta lu ci ón be sa qui",
    "east": "ка ро ми ну ст во ле да пр жи че ны",
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc variant _doc _variant digest size bucket item node key _key count start end kind _plan "
    "row _row row_no _cuts _characters spans score first position draw fingerprint bytes Target a.b"
).split()


def generate_text(seed: object, num_words: int, lang: str = "north") -> str:
    """Generate random words of one to four syllables, deterministically for a given seed."""
    rng = Random(str(seed))
    syllables = SYLLABLES[lang].split()
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def edited(text: str, positions: range | list[int], tag: object = "") -> str:
    """Return the text with the words at the given positions replaced."""
    words = text.split()
    for position in positions:
        words[position] = f"changed{tag}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows with optional lang and source."""
    return make_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows]
    ).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a string column for each name in CONFLICTING_COLUMNS, with the name as its value."""
    return rows.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty and long texts, and duplicate texts/rows/ids."""
    duplicate_text = generate_text("shared", 80)
    return [
        (1, None, "north", "web"),
        (2, "", None, None),
        (3, " \n\t\n", "south", "web"),
        (4, duplicate_text, "north", None),
        (5, duplicate_text, None, "books"),
        (6, generate_text("twice", 60, "south"), "south", "books"),
        (6, generate_text("twice", 60, "south"), "south", "books"),
        (7, generate_text("one id", 50), "north", "web"),
        (7, generate_text("two texts", 70, "east"), "east", "web"),
        (None, generate_text("no id", 40, "east"), "east", "web"),
        (None, duplicate_text, "north", "web"),
        (None, None, None, None),
        (-8, "🍦 \0 12345 ½", "north", ""),
        (2**62, generate_text("very long", 60_000), "north", "web"),
    ]


def sort_by_id(rows: list[tuple]) -> list[tuple]:
    """Sort rows by id, then by the remaining columns, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
