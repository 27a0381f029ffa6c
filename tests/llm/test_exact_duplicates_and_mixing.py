"""Exact duplicates and source mixing against plain Python on small, odd tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from listing_analytics.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from listing_analytics.llm.mixing import mix_sources, repeat_to_mix

SCHEMA = "doc_id long, text string, source string, kept string, row int"


def rows():
    rng = random.Random(3)
    texts = ["", None, " ", "a b", "ab", "a\tb ", "a b", "é", "x" * 9000, "\x0b\x0c"] + [f"t {i}" for i in range(20)]
    out = [(i, rng.choice(texts), rng.choice(["a", "b", "", None, "Z"]), "k", i) for i in range(400)]
    return out + [(500 + i, "hot copy", "a", "k", i) for i in range(300)] + [(7, "hot copy", "a", "k", 0)] * 3 + [(None, "ab", "b", None, 1)]


def test_one_row_per_text_stays(spark):
    data = rows()
    documents = spark.createDataFrame(data, SCHEMA).repartition(23)
    bare = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = defaultdict(list)
    for doc_id, text, *_ in data:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id))
    out = exact_duplicates(documents).collect()
    expected = Counter()
    for doc_id, text, *_ in data:
        group = groups[bare(text)]
        expected[doc_id, min(group)[2], len(group), hashlib.sha256(bare(text).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out) == expected
    assert sum(r.kept for r in out) == len(groups)
    assert all(r.doc_id == r.keep_id for r in out if r.kept)
    left = drop_exact_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(bare(r.text) for r in left.collect()) == sorted(groups)
    assert exact_duplicates(documents.where("false")).collect() == []


def expected_targets(sizes):
    """Shares by weight; what exceeds twice a source's size is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    target, open_, budget = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        share = {n: budget * weight[n] / sum(weight[m] for m in open_) for n in open_}
        above = {n for n in open_ if share[n] > 2 * sizes[n]}
        if not above:
            return target | share
        target |= {n: 2 * sizes[n] for n in above}
        budget -= sum(2 * sizes[n] for n in above)
        open_ -= above
    return target


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    pick = lambda: rng.choices(["a", "b", "c", "", None, "Z", "é"], [50, 3, 10, 2, 5, 8, 1])[0]
    data = [(i, "w " * rng.randint(0, 40), pick(), "k", i) for i in range(3000)] + [(9000, None, None, None, None)]
    documents = spark.createDataFrame(data, SCHEMA).repartition(7)
    out = mix_sources(documents).collect()
    source = {d[0]: d[2] for d in data}
    sizes, taken, target = Counter(), Counter(), {}
    for r in out:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken == r.copies * r.size and r.copies in (0, 1, 2)
    assert len(out) == len(data) and sum(sizes.values()) == sum(len((d[1] or "").split()) for d in data)
    expected = expected_targets(sizes)
    for name in sizes:
        assert abs(target[name] - expected[name]) < 1e-6 * (1 + expected[name])
        assert abs(taken[name] - target[name]) <= 20, name
    assert sorted(out) == sorted(mix_sources(documents.repartition(3)).collect())
    repeated = repeat_to_mix(documents)
    assert repeated.columns == documents.columns
    assert Counter(r.doc_id for r in repeated.collect()) == +Counter({r.doc_id: r.copies for r in out})
    assert mix_sources(documents.where("false")).collect() == []


def test_empty_texts_of_a_source_at_its_limit_get_no_extra_copy(spark):
    data = [(i, "w w" if i % 2 else "", "small", "k", i) for i in range(200)] + [(1000 + i, "w " * 50, "z", "k", i) for i in range(200)]
    out = mix_sources(spark.createDataFrame(data, SCHEMA)).where("source_size = 200").collect()
    assert len(out) == 200 and {r.copies for r in out} == {2}
