"""Tests for WordTable lookups against a Python dict, using synthetic words."""

import random

import pyarrow as pa
import pytest

from reeldex.llm.word_table import WordTable


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_ranks_match_dict_lookup(size):
    rng = random.Random(size)
    random_words = [
        "".join(rng.choices("a\x00é\x10", k=rng.randrange(20))) for _ in range(40_000)
    ]
    words = [
        *(
            "a" * length + suffix
            for length in range(20)
            for suffix in ("", "\x00", "\x10")
        ),
        *random_words,
    ]
    vocabulary = list(dict.fromkeys(words))[::2][:size]
    ranks = {word: rank for rank, word in enumerate(vocabulary, 1)}
    table = WordTable(pa.array(vocabulary, pa.string()))
    assert table.ranks(pa.array(["skipped", *words])[1:]).tolist() == [
        ranks.get(word, 0) for word in words
    ]
    assert table.ranks(pa.array([], pa.string())).tolist() == []
