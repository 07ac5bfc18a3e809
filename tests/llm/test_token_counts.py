"""Test token counts against the tokenizer libraries and verify cache reuse."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower, sha2, unhex

from saleslake.llm.token_counts import TokenCache, count_tokens
from saleslake.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    sort_by_id,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import values

FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x7f\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}'.é×ж日🍦\0"
]
FRAGMENTS += ["'s", "word", "12", "<|endoftext|>"]


def get_vocabulary_path(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def make_reference_token_counter(filename: str):
    if filename.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=get_vocabulary_path(filename)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(get_vocabulary_path(filename))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture
def cache(spark, tmp_path) -> TokenCache:
    return TokenCache(
        spark, str(tmp_path), Vocabulary(get_vocabulary_path("byte_bpe_50k.json"))
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_full_text(name):
    vocabulary = Vocabulary(get_vocabulary_path(name))
    reference_count = make_reference_token_counter(name)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
        )
    )
    def assert_counts_match(texts):
        assert vocabulary.count(pa.array(texts, pa.string())).tolist() == list(
            map(reference_count, texts)
        )

    assert_counts_match()


def test_edge_case_rows(spark, cache):
    reference_count = make_reference_token_counter("byte_bpe_50k.json")
    rows = [(row[0], row[1] or "") for row in make_edge_case_rows()]
    result = count_tokens(
        with_clashing_columns(documents(spark, make_edge_case_rows())), cache
    )
    assert sort_by_id(result.collect()) == sort_by_id(
        [(doc_id, len(t.encode()), reference_count(t)) for doc_id, t in rows]
    )
    assert cache.entries().count() == len({text for _, text in rows})


def test_only_distinct_cache_misses_are_tokenized(spark, cache, monkeypatch):
    count_tokens(documents(spark, [(1, "one"), (2, "one"), (3, "one two")]), cache)
    new_docs = documents(
        spark, [(4, "one two"), (5, "one two three"), (6, "one two three")]
    )
    assert values(count_tokens(new_docs, cache), "n_tokens") == [2, 3, 3]
    assert values(cache.entries(), "n_tokens") == [1, 2, 3]

    monkeypatch.delattr(TokenCache, "add")
    assert values(count_tokens(new_docs, cache), "n_tokens") == [2, 3, 3]


def test_duplicate_cache_entries_do_not_duplicate_rows(spark, cache):
    docs = documents(spark, [(1, "one")])
    for _ in range(2):
        cache.add(docs.withColumn("digest", unhex(sha2("text", 256))))
    assert count_tokens(docs, cache).collect() == [(1, 3, 1)]


def test_cache_is_isolated_per_tokenizer(spark, cache, tmp_path):
    docs = documents(spark, [(1, "1234567890")])
    count_tokens(docs, cache)
    other_cache = TokenCache(
        spark, str(tmp_path), Vocabulary(get_vocabulary_path("piece_bpe_32k.model"))
    )
    assert values(count_tokens(docs, other_cache), "n_tokens") == [11]
    assert values(count_tokens(docs, cache), "n_tokens") == [4]


def test_cache_is_keyed_by_normalized_text(spark, cache):
    docs = documents(spark, [(1, "ONE TWO"), (2, "one two")])
    assert values(count_tokens(docs, cache, normalize=lower), "n_tokens") == [2, 2]
    assert cache.entries().count() == 1


def test_empty_input(spark, cache):
    assert count_tokens(documents(spark, []), cache).collect() == []
