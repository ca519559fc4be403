import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.llm import words
from tillsight.llm.bitmap import in_bitmap

TEXTS = st.lists(st.text(alphabet="abAB é.\n_1", max_size=40), min_size=1, max_size=6)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_exactly_for_equal_words(texts):
    hashes, counts = words.word_hashes(texts)
    plain = [re.findall(r"\w+", t.lower()) for t in texts]
    assert counts.tolist() == [len(p) for p in plain]
    flat = [w for p in plain for w in p]
    assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) == len(set(hashes))


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_shingles_match_runs_of_words(texts, width):
    hashes, counts = words.word_hashes(texts)
    runs, doc = words.shingles(hashes, counts, width)
    expected = []
    for i, text in enumerate(texts):
        plain = re.findall(r"\w+", text.lower())
        last = max(1, len(plain) - width + 1) if plain else 0
        expected += [(i, tuple(plain[k : k + width])) for k in range(last)]
    assert doc.tolist() == [i for i, _ in expected]
    said = [e for _, e in expected]
    assert len(set(zip(said, runs.tolist(), strict=True))) == len(set(said)) == len(set(runs))


def test_long_texts_are_cut_at_white_space_without_changing_a_word():
    text = "alpha beta " * 40_000
    assert "".join(words.cut(text)) == text
    hashes, counts = words.word_hashes([text])
    assert counts.tolist() == [80_000]
    assert len(np.unique(hashes)) == 2


def test_bitmap_keeps_every_hash_it_was_made_from():
    keys = np.arange(1000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bitmap = np.zeros(1 << 10, np.uint64)
    cell = (keys >> np.uint64(6)) & np.uint64(len(bitmap) - 1)
    np.bitwise_or.at(bitmap, cell, np.uint64(1) << (keys & np.uint64(63)))
    assert in_bitmap(bitmap, keys).all()
    assert not in_bitmap(np.zeros(1 << 10, np.uint64), keys).any()


def test_rare_ideographs_are_letters():
    hashes, counts = words.word_hashes(["\U00020000\U0002A6D6 \U00020001", "\U00020001\U0001F600"])
    assert counts.tolist() == [2, 1] and hashes[1] == hashes[2] != hashes[0]
