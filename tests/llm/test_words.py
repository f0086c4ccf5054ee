"""Tests for splitting and hashing words in Arrow buffers."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.words import Words, ngram_hashes
from tests.llm.corpora import split_words

TEXTS = st.lists(st.text("ab \n\t\x00é 🌧", max_size=40), min_size=1, max_size=6)


def is_same_grouping(left, right) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_words_match_regex_split_on_sliced_array(texts, arrow_type):
    words = Words.of(pa.array(["before", *texts, "after"], arrow_type)[1:-1])
    expected = [word for text in texts for word in split_words(text)]
    assert words.quote(np.arange(len(expected)), 1).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert is_same_grouping(expected, words.hashes().tolist())
    assert is_same_grouping(expected, words.symbols().tolist())


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


@given(st.text("ab", max_size=60), st.integers(1, 9))
def test_ngram_hashes_match_iff_ngrams_are_equal(letters, size):
    hashes = ngram_hashes(Words.of(pa.array([" ".join(letters)])).hashes(), size)
    assert is_same_grouping(
        [letters[i : i + size] for i in range(len(letters) - size + 1)], hashes.tolist()
    )
