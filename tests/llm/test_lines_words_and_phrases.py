"""Repeated lines, spelling variants and collocations against plain Python versions, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from listing_analytics.llm import phrases, repeated_lines, spelling

SCHEMA = "doc_id long, text string, lang string, n long, word string, id long, lines string, digest string, tile long, ids string"
LETTERS = "abÀà"


def documents(spark, texts, lang="en"):
    """Documents whose other columns have names that the operators use themselves."""
    rows = [(i, text, lang, 1, "x", 1, "x", "x", 1, "x") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def kept_lines(texts, min_documents, min_chars):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(list)
    for i, text in texts:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders[line].append(i)
    rank = lambda i: -1 if i is None else i
    dropped = lambda i, line: len(line) >= min_chars and len(holders[line]) >= min_documents and rank(i) < max(map(rank, holders[line]))
    result = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not dropped(i, key(line))]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("min_documents", [1, 2, 5])
def test_repeated_lines_stay_in_the_last_document_only(spark, min_documents):
    rng = random.Random(min_documents)
    lines = ["", "same", " Same\t", "SAME\r", "Ärger", "ärger", "other", " same", "long line " * 50, "short"]
    texts = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 9)))) for i in range(60)]
    texts += [(60, None), (61, ""), (3, texts[3][1]), (5, "same\nanother text with the same id"), (None, "same\nother"), (62, "\n".join(lines * 200))]
    found = repeated_lines.drop_repeated_lines(documents(spark, texts), min_documents=min_documents, min_chars=4)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == kept_lines(texts, min_documents, 4)


def test_no_documents(spark):
    empty = documents(spark, [])
    assert repeated_lines.drop_repeated_lines(empty).isEmpty()
    assert spelling.spelling_variants(spelling.count_words(empty)).isEmpty()
    assert phrases.collocations(empty).isEmpty()


def edited(word):
    for i in range(len(word) + 1):
        yield from (word[:i] + letter + word[i:] for letter in LETTERS)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + letter + word[i + 1 :] for letter in LETTERS)


def variants(counts):
    near = {word: (set(edited(word)) & set(counts)) - {word} for word in counts}
    best = {word: min(near[word], key=lambda other: (-counts[other], other), default=None) for word in counts}
    form = {word: other if other and counts[other] >= 2 * counts[word] else None for word, other in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {word: (form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("block", [500, 7])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # small blocks divide most tiles
    rng = random.Random(block)
    words = {"".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 6))) for _ in range(400)} | {"a" * 300, "a" * 301}
    counts = {word: rng.choice([1, 2, 3, 4, 8, 50]) for word in words}
    rows = [(word, n, "x") for word, n in counts.items()] + [(None, 5, "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, best string")).collect()
    assert len(found) == len(counts) and {r.word: tuple(r)[1:] for r in found} == variants(counts)


def test_words_are_whole_runs_of_latin_letters(spark):
    texts = [(1, "Straße STRAßE strasse Éclair éclair naïve-naïve x1hello2"), (2, None), (3, ""), (3, "hello Hello")]
    found = spelling.count_words(documents(spark, texts), min_count=2)
    assert {r.word: r.n for r in found.collect()} == {"straße": 2, "naïve": 2, "hello": 3}


def leading_phrases(texts, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in texts:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\f\r]", (text or "").lower()):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, known in counts.items():
        often = {phrase: a for phrase, a in known.items() if len(phrase) > 1 and a >= min_count}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * known[p[i : i + k]]}
        rows = []
        for phrase in often.keys() - inside:
            cuts = [(2000000 * often[phrase] // (known[phrase[:k]] + known[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -often[phrase], " ".join(phrase).encode(), known[phrase[:k]], known[phrase[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("broadcast", [True, False])
def test_collocations_equal_plain_counts(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(phrases, "BROADCAST_WORDS", 0)
    monkeypatch.setattr(phrases, "SLICE", 50)
    monkeypatch.setattr(phrases, "SLOTS_PER_FILTER", 200)
    monkeypatch.setattr(phrases, "SLOTS_PER_MERGE", 300)
    rng = random.Random(7)
    words = ["new", "york", "York", "city", "the", "of", "ŭ", "rare1", "in one"]
    text = lambda size: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", " new york city "]) for _ in range(size))
    texts = [(rng.choice(["en", "de", None]), text(rng.randint(0, 40))) for _ in range(80)] + [("en", None), ("en", " .. "), ("de", text(2000))]
    texts += texts[:9]
    found = phrases.collocations(spark.createDataFrame(texts, "lang string, text string"), min_count=8, top=25)
    assert sorted(tuple(r) for r in found.collect()) == leading_phrases(texts, 8, 25)


@pytest.mark.parametrize("bits", [16, 37, 64])
def test_filters_keep_every_phrase(bits):
    rng = np.random.default_rng(bits)
    upper, lower = (rng.integers(0, 2**bits - 1, 5000, np.uint64, endpoint=True) for _ in range(2))
    upper[:2000], lower[:2000] = upper[2000:4000], lower[2000:4000]
    assert all((x == y).all() for x, y in zip(phrases.unpermute(*phrases.permute(upper, lower, bits), bits), (upper, lower)))
    halves = [phrases.QuotientFilter.of(*phrases.permute(upper[rows], lower[rows], bits)) for rows in (slice(0, 2500), slice(2500, None))]
    ranges = defaultdict(list)
    for half in halves:
        for number, slots in half.pieces(bits, 7):
            ranges[number].append(phrases.QuotientFilter.from_bytes(slots))
    found = Counter()
    for filters in ranges.values():
        whole = phrases.QuotientFilter.merged(filters)
        pairs = zip(*(x.tolist() for x in phrases.unpermute(whole.quotients, whole.remainders, bits)))
        found.update(dict(zip(pairs, whole.counts.tolist())))
    assert found == Counter(zip(upper.tolist(), lower.tolist()))
