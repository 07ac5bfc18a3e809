"""Finding personal data. Every address and number here is made up for the tests."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, size

from saleslake.llm.pii.boosting import (
    fit_trees,
    logistic,
    margin_sql,
    predict_margins,
    platt_scaling,
)
from saleslake.llm.pii.examples import generate_synthetic_examples
from saleslake.llm.pii.model import train_pii_model
from saleslake.llm.pii.spans import find_pii, redact_pii
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_by_id,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def standard_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts: list[str]) -> list[str]:
    result = redact_pii(documents(spark, list(enumerate(texts))), model)
    return [text for _, text in values(result, "doc_id", "text")]


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 2)).astype(float)
    labels = (features[:, 0] > 2) != (features[:, 1] > 5)
    trees = fit_trees(features, labels, trees=10, depth=2, learning_rate=0.5)
    assert np.array_equal(predict_margins(trees, features) > 0, labels)
    df = make_df(spark, "a double, b double", features.tolist())
    sql_margins = values(
        df.select(expr(margin_sql(trees, "ab")).alias("margin")), "margin"
    )
    assert sql_margins == pytest.approx(sorted(predict_margins(trees, features)))


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < logistic(0.5 * margins - 1)
    assert platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_spans_flagged_certain_equal_validated_regex_matches(spark, model):
    fragments = [
        *"@.-+ ()_é🍦\n",
        "a",
        "b.c",
        "a@b.c",
        "1",
        "255",
        "256",
        "007",
        "1.2.3.4",
    ]
    fragments += [
        ".9",
        "+1 ",
        "4111111111111111",
        "4111 1111",
        "(555) 010-9999",
        "0" * 30,
    ]
    rng = Random(2)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    result = sort_by_id(
        find_pii(documents(spark, list(enumerate(texts))), model).collect()
    )
    certain_spans = [
        [tuple(span)[:3] for span in spans if span.certain] for _, spans in result
    ]
    assert certain_spans == list(map(standard_spans, texts))


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=99)
    key_columns = ("doc_id", "kind", "start", "end")
    expected = set(
        values(examples_df.selectExpr("doc_id", "inline(spans)"), *key_columns)
    )
    spans_df = find_pii(examples_df, model).selectExpr("doc_id", "inline(spans)")
    is_certain = {
        row[:-1]: row[-1] for row in values(spans_df, *key_columns, "certain")
    }
    model_spans = {span for span, certain in is_certain.items() if not certain}
    assert len(is_certain.keys() & expected) >= 0.97 * len(expected)
    assert len(model_spans & expected) >= 0.97 * len(model_spans) > len(expected) / 2


def test_nonstandard_candidates_are_classified_by_format_and_context(spark, model):
    cases = {
        "Write to jo.doe [at] example [dot] org today": "Write to [EMAIL] today",
        "von jürgen.b@example.de kam nichts": "von [EMAIL] kam nichts",
        "Please call 555-0142 after six": "Please call [PHONE] after six",
        "Office: (212) 555-0199.": "Office: [PHONE].",
        "blocked 203[.]0[.]113[.]7 again": "blocked [IP] again",
        "peer 2001:db8::8a2e:73 left": "peer [IP] left",
        "my card is 4111 1111 2345 6780, thanks": "my card is [CARD], thanks",
        "4539578763621486 5425233430109903": "[CARD] [CARD]",
        "Your order 555-0142 has shipped": None,
        "invoice 7302918465019384 is due": None,
        "On 2024-03-15 at 14:45:20 we had 3 250 000 views": None,
        "three pies @ 4.50 each": None,
    }
    assert redact_texts(spark, model, list(cases)) == [
        redacted or text for text, redacted in cases.items()
    ]


def test_overlapping_spans_are_fully_redacted(spark, model):
    assert redact_texts(spark, model, ["🍦 a@10.0.0.1, +1 212 555 0199x@b.co!"]) == [
        "🍦 [EMAIL], [PHONE][EMAIL]!"
    ]


def test_handles_long_character_runs_and_many_spans(spark, model):
    runs = ["7" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "a@b" + ".c" * 150_000]
    docs = documents(spark, list(enumerate([*runs, "é 10.0.0.1, " * 20_000])))
    counts_df = find_pii(docs, model).select("doc_id", size("spans"))
    assert sorted(counts_df.collect()) == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 20_000)]
    assert redact_texts(spark, model, ["é 10.0.0.1, " * 20_000]) == [
        "é [IP], " * 20_000
    ]


def test_edge_case_rows(spark, model):
    rows = make_edge_case_rows() + [
        (doc_id, "a@b.co", None, None) for doc_id in (6, 9, 9, None)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert sort_by_id(
        find_pii(docs, model).select("doc_id", size("spans")).collect()
    ) == sort_by_id([(doc_id, int(text == "a@b.co")) for doc_id, text, *_ in rows])
    assert sort_by_id(redact_pii(docs, model).collect()) == sort_by_id(
        [
            (
                doc_id,
                "[EMAIL]" if text == "a@b.co" else text,
                *rest,
                *CONFLICTING_COLUMNS,
            )
            for doc_id, text, *rest in rows
        ]
    )


def test_query_plan_has_no_python_operators(spark, model, sample_dir):
    result = find_pii(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
    assert not re.search(
        "Python|Arrow|Pandas|RDD", result._jdf.queryExecution().toString()
    )


def test_empty_input(spark, model):
    assert find_pii(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="both personal data and look-alikes"):
        train_pii_model(generate_synthetic_examples(spark, 0))
