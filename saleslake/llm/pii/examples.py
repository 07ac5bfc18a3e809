"""Generate synthetic labelled training sentences from templates and seeded random values.

Labelled real PII is rarely available. These examples cover the common PII formats, along with hard
negatives that resemble them. Extend or replace them with labelled text from your own corpus.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from saleslake.functions.columns import computed_once
from saleslake.llm.pii.candidates import luhn_remainder


class ExampleTemplate(NamedTuple):
    """Value formats and surrounding context for one kind of PII, or for a hard negative.

    Alternatives are separated by `|`. In a shape, `#` is a digit, `N` a digit from 2 to 9, `O` a
    number up to 255, `H` a hexadecimal digit, `W` a word and `L` the Luhn check digit.
    """

    kind: str | None
    shapes: str
    before: str
    after: str = ""


EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        "W.W@W.com|W##@W.W.org|WéW@W.fr|ñW.##@W#.W.com|W@WüW.de|W @ W.net|W [at] W [dot] com|"
        "W.W(at)W.de|W at W dot org|W{at}W{dot}net",
        "|||email: |write to |contact |Kontakt: |courriel |correo ",
    ),
    ExampleTemplate(
        "ip",
        "O.O.O.O|O[.]O[.]O[.]O|O.O.O[.]O|O dot O dot O dot O|HHHH:HHH::HHHH:HH|fe80::HHHH:HHHH|"
        "HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH|2HHH:HHH:H:HH::H",
        "|||IP |client |login from |host |Adresse ",
    ),
    ExampleTemplate(
        "card",
        "4##############L|5##############L|5### #### #### ###L|4###.####.####.###L|"
        "5###/####/####/###L|37## ###### ####L|################|####-####-####-####|"
        "#### #### #### ####",
        "|||card |Visa |paid with |credit card no. |Kreditkarte |carte |tarjeta ",
        "|||| ##/##| ###",
    ),
    ExampleTemplate(
        "phone",
        "+1 (N##) N##-####|+## ## #### ####|(N##) N##-####|N##-N##-####|N##.N##.####|"
        "0## #### ####|0N ## ## ## ##|0N.##.##.##.##|0###/#######|00## ### #######",
        "|||phone: |call |Tel. |mobile |fax |Telefon |appelez le |llame al ",
    ),
    ExampleTemplate(
        "phone",
        "N##-####|N#########|0##########|6## ### ###|+## #####",
        "phone: |call me on |Tel. |mobile |cell |dial |Handy |tél. |móvil ",
    ),
    ExampleTemplate(
        None,
        "################|############|##########|#######|####-####-####-####|N##-N##-####|"
        "978-#-###-#####-#|978##########|###-#######-#######|0##########|N##-####",
        "order |invoice no. |serial |ISBN |tracking number |ticket |part |ref. |Rechnung |pedido ",
    ),
    ExampleTemplate(
        None,
        "20##-0#-1#|1#.0#.20##|0#/2#/19##|20##-0#-2# 1#:3#:0#|1#:4#:2#|19##-20##|19## 19## 20##|"
        "1#########|1############|N######|N#######|#.#########|###.######|0.################|"
        "# # # # # # # #|## ## ###|0000000000000000|##################",
        "||||on |at |from |timestamp ",
    ),
    ExampleTemplate(
        None,
        "N ### ###|N## ### ###|N.###.###|N#.###.###.9##|N#########",
        "||total |price |$|€ |about ",
        "|| EUR| dollars| bytes| people| views",
    ),
    ExampleTemplate(
        None,
        "#.#.####.##|1#.0.9##.###|N9#.O.O.9##|HH:HH:HH:HH:HH:HH|W@2x.png|W@#.#.#|W@##.##|"
        "W @ #.##|#:#:#|HHHHHHHH-####-####-####-############",
        "|||version |build |install |section ",
    ),
    ExampleTemplate(
        None,
        "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH|HHHa################fHHHH|Hc##########bHH|"
        "0#########eHHHHHHH|HHHHHHd0##########|################cHHHH|HHHHe################",
        '||commit |token = "|sha1 ',
    ),
)
_PREFIXES = "|W |W W W |W, W. |W W W W W W |W\n"
_SUFFIXES = "|.| W W.|, W W|\nW|!! W|%%% W|$$$ W|; W|) W"


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Rows of `doc_id`, `text` and `spans`; about half hold one piece of personal data."""

    def random_int(*salts: Column | str) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), "id", *map(lit, salts)), 1)

    def random_choice(options: Column, salt: str) -> Column:
        return get(options, (random_int(salt) % size(options)).cast("int"))

    def render(alternatives: Column, salt: str) -> Column:
        symbols = split(random_choice(split(alternatives, r"\|"), salt), "")
        return array_join(
            transform(symbols, lambda c, i: _fill_placeholder(c, random_int(salt, i))),
            "",
        )

    templates = from_json(
        lit(json.dumps([row._asdict() for row in EXAMPLE_TEMPLATES])),
        "array<map<string, string>>",
    )
    template = col("chosen")
    left_context = random_choice(split(template.before, r"\|"), "cue")
    right_context = render(template.after, "sequel")
    parts = struct(
        concat(render(lit(_PREFIXES), "opening"), left_context).alias("head"),
        render(template.shapes, "shape").alias("value"),
        concat(right_context, render(lit(_SUFFIXES), "closing")).alias("tail"),
    )
    head = col("parts.head")
    value = col("parts.value")
    luhn_input = regexp_replace(translate(value, "L", "0"), "[^0-9]", "")
    check_digit = ((10 - luhn_remainder(luhn_input)) % 10).cast("string")
    start = length(head).cast("long")
    end = start + length(value)
    span = struct(template.kind.alias("kind"), start.alias("start"), end.alias("end"))
    return (
        spark.range(num_examples)
        .withColumn("chosen", computed_once(random_choice(templates, "notation")))
        .withColumn("parts", computed_once(parts))
        .select(
            col("id").alias("doc_id"),
            concat(head, replace(value, lit("L"), check_digit), "parts.tail").alias(
                "text"
            ),
            when(template.kind.isNotNull(), array(span)).alias("spans"),
        )
    )


def _fill_placeholder(symbol: Column, random_value: Column) -> Column:
    letters = translate(
        (random_value % 10**8).cast("string"), "0123456789", "aeioukmnrs"
    )
    return (
        when(symbol == "#", (random_value % 10).cast("string"))
        .when(symbol == "N", (random_value % 8 + 2).cast("string"))
        .when(symbol == "O", (random_value % 256).cast("string"))
        .when(symbol == "H", lower(F.hex(random_value % 16)))
        .when(symbol == "W", left(letters, (random_value % 7 + 2).cast("int")))
        .otherwise(symbol)
    )
