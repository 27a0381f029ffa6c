"""Toxicity scores: accuracy on held-out texts, and odd rows."""

import random

from listing_analytics.llm.toxicity import THRESHOLD, toxicity_score, train_toxicity_model


def rows(seed, count):
    """Made-up texts; a tenth insult the reader with words that no other text has."""
    rng = random.Random(seed)
    words = [a + b + c for a in "bcdfg" for b in "aeiou" for c in "klmnp"]
    out = []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(5, 200))
        toxic = i % 10 == 0
        for _ in range(rng.randint(2, 5) * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["grumpface", "grumphead", "Zonker!"]))
        out.append((i, " ".join(text), int(toxic)))
    return out


def test_held_out_accuracy_and_odd_rows(spark):
    train = spark.createDataFrame(rows(1, 1500), "doc_id long, text string, toxic int")
    odd = [(None, "x", 1), (5000, None, None), (5001, "", 0), (5001, "", 0)]
    documents = train.union(spark.createDataFrame(odd, train.schema)).withColumnRenamed("toxic", "positive")
    model = train_toxicity_model(documents, train.select("doc_id", "toxic"))
    test = spark.createDataFrame(rows(2, 500) + odd, train.schema)
    out = test.select("toxic", "text", toxicity_score(test, model).alias("score")).collect()
    assert len(out) == 504 and all(0 <= r.score <= 1 for r in out)
    right = [(r.score >= THRESHOLD) == bool(r.toxic) for r in out if r.text and r.text != "x"]
    assert sum(right) / len(right) > 0.97
    unseen = train_toxicity_model(documents, train.where("toxic = 0").select("doc_id", "toxic"))
    assert test.where(toxicity_score(test, unseen) >= THRESHOLD).count() == 0
