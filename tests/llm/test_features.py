import tracemalloc
import unicodedata
from itertools import groupby
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standpipe.llm import features, language, quality, toxicity
from standpipe.llm.features import Indicators, Tokens, Vocabulary
from standpipe.llm.texts import Texts
from tests.llm.support import generate_text

EXTRACTORS = [quality._features, toxicity._features, language._extract_features]


def make_texts(*texts: str) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


def kind_of(character: str) -> str:
    category = unicodedata.category(character)[0]
    if category == "Z" or character in "\t\n\v\f\r":
        return "gap"
    return (
        "mark"
        if category in "PS" or (character.isascii() and category == "C")
        else "word"
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text(max_size=12) | st.text("a字。，　 «😀×", max_size=8), max_size=4)
)
def test_tokenizer_splits_on_unicode_whitespace_and_punctuation(raw_texts):
    texts = make_texts(*raw_texts)
    tokens = Tokens.of(texts)
    token_bytes = texts.spans(tokens.starts, tokens.ends).to_arrow().to_pylist()
    assert list(zip(tokens.owners, token_bytes, tokens.is_word)) == [
        (text_index, "".join(chars).encode(), kind == "word")
        for text_index, text in enumerate(raw_texts)
        for kind, chars in groupby(text, kind_of)
        if kind != "gap"
    ]
    assert all(
        len(Indicators.of(texts, extract)) == len(raw_texts) for extract in EXTRACTORS
    )


def test_token_hash_depends_on_every_byte():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert len(set(Tokens.of(make_texts(" ".join(words))).hashes)) == len(words)


@pytest.mark.parametrize("extract", EXTRACTORS)
def test_chunked_features_match_full_text_features(extract):
    rng = Random(0)
    parts = [
        *generate_text(1, 300).title().split(),
        "。",
        "字句字",
        "!?",
        "x" * 3000,
        ". " * 900,
    ]
    long_text = "".join(
        rng.choice(parts) + rng.choice(["", " ", " ", ", "]) for _ in range(5000)
    )
    texts = make_texts("short one", "", long_text, long_text[::-1], "end")
    expected = Indicators.of(texts, extract)
    with mock.patch.object(features, "PIECE_BYTES", 501):
        chunked = Indicators.of(texts, extract)
    assert np.array_equal(chunked.offsets, expected.offsets) and np.array_equal(
        chunked.columns, expected.columns
    )
    assert len(Vocabulary.of(expected).encode(expected).columns) == len(
        expected.columns
    )


@pytest.mark.parametrize("extract", EXTRACTORS)
def test_peak_memory_is_bounded_for_long_text(extract):
    texts = make_texts(f"{generate_text(2, 500)} " * 3000)
    tracemalloc.start()
    Indicators.of(texts, extract)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * len(texts.data)
