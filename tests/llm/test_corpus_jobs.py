"""The jobs over stored tables and the training-corpus pipeline, on a small folder of made-up and odd rows."""

import hashlib
import os
import random
import zlib

import pytest

import corpus_pipeline
from listing_analytics.llm import jobs
from listing_analytics.llm.near_duplicates import text_similarity

tokenizers = pytest.importorskip("tokenizers")
WORDS = [a + b + c for a in "bcdfg" for b in "aeiou" for c in "klmnp"]
TOXIC, COPIES, NEAR = range(600, 660), range(700, 720), range(800, 812)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts():
    """Made-up texts by id: clean ones, insults, copies apart from white space, near copies, and odd ones."""
    rng = random.Random(11)
    draw = lambda count: rng.choices(WORDS, k=count)
    out = {i: " ".join(draw(rng.randint(20, 80))) for i in range(600)}
    out |= {i: " ".join(["grumpface", *draw(20), "grumphead", *draw(10), "grumpface"]) for i in TOXIC}
    copied, near = draw(40), draw(200)
    out |= {i: ("  " if i % 2 else " ").join(copied) for i in COPIES}
    out |= {i: " ".join([*near[:-1], f"end{i}"]) for i in NEAR}
    return out | {900: None, 901: "", 902: " \n", 903: "x" * 50_000, 904: "mail a.b@c.example or 10.0.0.1, 4111 1111 1111 1111"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en" if i % 3 else None, ["a", "b", None][i % 3], "extra") for i, text in texts().items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
    documents.repartition(5).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in texts()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_digests_of_token_ids_equal_those_of_the_tokenizers_library(spark, folder):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = set()
    for doc_id, text in texts().items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.add((doc_id, len(ids), sha(",".join(map(str, ids))), sha(decoded)))
    assert {tuple(row) for row in jobs.token_digests(spark, folder).collect()} == expected


def test_counts_and_digest_of_personal_data(spark, folder):
    out = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert out.keys() == texts().keys()
    assert out[904][1:6] == (1, 1, 1, 0, sha("email:5:18,ip:22:30,card:32:51"))
    assert all(r[1:6] == (0, 0, 0, 0, sha("")) for doc_id, r in out.items() if doc_id != 904)


def test_toxicity_is_scored_without_held_out_labels(spark, folder):
    out = jobs.toxicity_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in out)
    assert all(r.predicted == (r.score >= 0.3) for r in out)
    held_out = [r for r in out if r.held_out and texts()[r.doc_id]]
    assert sum(r.predicted == (r.doc_id in TOXIC) for r in held_out) >= 0.95 * len(held_out)


def test_every_stage_of_the_pipeline_takes_effect(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = docs.checkpoint()
        left.append([r.doc_id for r in docs.select("doc_id").collect()])
    clean = set(range(600))
    assert len(set(left[0]) & set(TOXIC)) <= 3 and len(clean - set(left[0])) <= 6
    assert len(set(left[1]) & set(COPIES)) == 1 and len(set(left[1]) & {900, 901, 902}) == 1
    assert clean & set(left[0]) <= set(left[1]) and set(NEAR) & set(left[0]) <= set(left[1])
    assert text_similarity(texts()[800], texts()[801]) >= 0.8 and set(left[2]) & set(NEAR) == {min(set(left[1]) & set(NEAR))}
    assert clean & set(left[1]) <= set(left[2])


def test_the_pipeline_encodes_what_the_mix_takes(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.decoded == (texts()[r.doc_id] or "") for r in rows)
    assert max(sum(r.doc_id == doc_id for r in rows) for doc_id in {r.doc_id for r in rows}) <= 2
