"""Near duplicates against a comparison of all pairs on a small, odd table."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from listing_analytics.llm import near_duplicates as near_duplicates_module
from listing_analytics.llm.near_duplicates import band_keys, drop_near_duplicates, near_duplicates, text_similarity


def edited(rng, words, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else word for word in words)


WORDS = [a + b + c for a in "bcdfg" for b in "aeiou" for c in "klmnp"]


def rows():
    """Made-up texts: families with more or fewer edits, one large family, short, empty and repeated texts."""
    rng = random.Random(8)
    texts = ["", None, " \n", "one", "one", "one two", "a b c d e", "a b c d e f", "a " * 3000]
    for family in range(30):
        words = rng.choices(WORDS, k=rng.randint(20, 400))
        texts += [edited(rng, words, rng.choice([0, 0.01, 0.02, 0.04, 0.1])) for _ in range(70 if family == 0 else 5)]
    return [(i, text, "x", i) for i, text in enumerate(texts)] + [(3, "one", "x", 0), (None, texts[-1], "x", 0)]


def test_similarity_is_jaccard_for_sets_and_is_estimated_by_the_bands():
    rng = random.Random(1)
    words = rng.sample(WORDS, 100)
    shingles = lambda text: {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
    a, b = " ".join(words), edited(rng, words, 0.03)
    expected = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert abs(text_similarity(a, b) - expected) < 1e-9
    agree = []
    for seed in range(300):
        words = [f"{seed}{word}" for word in rng.sample(WORDS, 60)]
        keys = band_keys([" ".join(words), " ".join([*words[:-4], "w", "x", "y", "z"])])
        agree.append(np.mean(keys[0] == keys[1]))
    assert abs(np.mean(agree) - (52 / 60) ** 5) < 0.03


@pytest.mark.parametrize("block", [500, 7])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    data = rows()
    group = list(range(len(data)))
    for i, j in combinations(range(len(data)), 2):
        if group[i] != group[j] and text_similarity(data[i][1] or "", data[j][1] or "") >= 0.8:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    smallest = {}
    for g, (doc_id, *_) in zip(group, data):
        smallest[g] = min(smallest.get(g, 10**9), 10**9 if doc_id is None else doc_id)
    documents = spark.createDataFrame(data, "doc_id long, text string, content string, kept long").repartition(5)
    out = near_duplicates(documents).collect()
    assert Counter((r.doc_id, r.group_id) for r in out) == Counter((d[0], smallest[g]) for d, g in zip(data, group))
    left = drop_near_duplicates(documents)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} - {None} == set(smallest.values())
    assert near_duplicates(documents.where("false")).collect() == []


def family(seed):
    """Made-up texts: copies of one that differ in the first word, one that is similar to the last of these only, and that one."""
    words = random.Random(seed).sample(WORDS, 100)
    changed = lambda *places: " ".join(f"new{place}" if place in places else word for place, word in enumerate(words))
    copies = [" ".join([f"copy{i}", *changed().split()[1:]]) for i in range(12)]
    return [*copies, changed(98), changed(98, 30, 60)]


@pytest.mark.parametrize("block", [500, 3])
def test_text_similar_only_to_a_less_central_one_is_grouped(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    texts = family(8)
    assert [text_similarity(text, texts[-1]) >= 0.8 for text in texts] == [False] * 12 + [True] * 2
    out = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.group_id for r in out} == {0}
