"""Links between embeddings against all pairs: odd vectors, and a large group of near copies."""

import numpy as np

from listing_analytics.llm.vectors import linked_vectors


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 32))
    for i in range(1500, 2500):  # near copies at distances around the threshold
        x[i] = x[i - 1500] + rng.normal(size=32) * rng.choice([0.05, 0.2, 0.3, 0.4])
    x[2500:2900] = x[0] + rng.normal(size=(400, 32)) * 0.1
    x[2900:] = x[1] * 3
    data = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0] * 5, [1.0] * 7 + [2.0]]
    data += [(5000 + i, v, "x") for i, v in enumerate(odd)]
    data += [(6000, [1.0, 2.0, 3.0], "x"), (6001, [2.0, 4.0, 6.0], "x"), (6002, [1.0, 2.0, 3.1], "x"), (6003, [3.0, -2.0, 1.0], "x")]  # a rarer length
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, content string").repartition(6)
    out = {r.vec_id: r for r in linked_vectors(frame, certainty=None).collect()}
    assert len(out) == len(data)
    assert [(out[i].n_links, out[i].component_id) for i in range(6000, 6004)] == [(2, 6000)] * 3 + [(0, 6003)]
    assert all((out[5000 + i].n_links, out[5000 + i].component_id, out[5000 + i].kept) == (0, 5000 + i, True) for i in range(len(odd)))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    links = np.array([out[i].n_links for i in range(len(x))])
    assert (links == close.sum(1)).all()
    group = np.arange(len(x))
    while True:
        lowest = np.minimum(group, np.where(close, group, len(x)).min(1))
        if (lowest == group).all():
            break
        group = lowest
    assert np.mean([out[i].component_id == group[i] for i in range(len(x))]) == 1
    assert all(r.kept == (r.vec_id == r.component_id) for r in out.values())
    assert linked_vectors(frame.where("false")).collect() == []


def test_large_group_of_near_copies_is_linked_whole(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(21_000, 32))
    x[:7000] = x[0] + rng.normal(size=(7000, 32)) * 0.13 * np.linalg.norm(x[0]) / 32**0.5
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    out = {r.vec_id: r.n_links for r in linked_vectors(frame).collect()}
    found = np.array([out[i] for i in range(len(x))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = np.concatenate([(unit[k : k + 1000] @ unit.T >= 0.95).sum(axis=1) - 1 for k in range(0, len(x), 1000)])
    assert expected[:7000].min() > 5000
    assert (found <= expected).all() and found.sum() >= 0.99 * expected.sum()
