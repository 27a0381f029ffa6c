"""Plain spans against the patterns they stand for, and learned ones on held-out texts."""

import random
import re

from listing_analytics.llm import personal_data
from listing_analytics.llm.personal_data import _digits, _luhn, added_spans, features, find_personal_data, plain_spans, stretches

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
CHECKS = [
    lambda text: True,
    lambda text: all(int(part) <= 255 for part in text.split(".")),
    _luhn,
    lambda text: 9 <= _digits(text) <= 15,
]


def test_plain_spans_equal_the_patterns():
    rng = random.Random(7)
    for _ in range(30_000):
        text = "".join(rng.choices("aB_@@..--+ 0123456789()%é", k=rng.randint(1, 40)))
        expected = [(k, *m.span()) for k in range(4) for m in re.finditer(PATTERNS[k], text) if CHECKS[k](m[0])]
        assert plain_spans(text) == expected, text
    assert plain_spans("4111 1111-1111 1111") == [(2, 0, 19)]
    assert plain_spans("1" * 200_000 + "a" * 200_000) == []


def test_learned_spans_and_odd_rows(spark):
    rng = random.Random(9)
    number = lambda: f"({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
    # Made-up contact details among words and harmless numbers.
    kinds = [lambda: f"+1 {number()}", lambda: f"a.{rng.randint(1, 99)}@mail.example.com", lambda: f"version {rng.randint(1, 9)}.0.",
             lambda: f"{rng.randint(1, 250)}.7.7.{rng.randint(1, 250)}", lambda: f"token {rng.getrandbits(160):040x}"]
    data = [(i, f"some words {rng.choice(kinds)()} and more {rng.choice(kinds)()}", "x") for i in range(1500)]
    homely = {2000 + i: f"call {number()} soon" for i in range(50)}
    pairs = {2500 + i: "call 0" + " ".join(str(rng.randint(10, 99)) for _ in range(5))[1:] + " soon" for i in range(50)}  # 06 12 34 56 78
    clean = {3000 + i: f"chapter {i} of {i + 7}, 19{i + 10}." for i in range(50)}
    data += [(i, text, "x") for i, text in (homely | pairs | clean).items()] + [(None, None, "x"), (1, "", "x"), (1, "@" * 5000 + "9 " * 5000, "x")]
    frame = spark.createDataFrame(data, "doc_id long, text string, spans string").repartition(4)
    rows = find_personal_data(frame).collect()
    assert len(rows) == len(data)
    out = {r.doc_id: r.spans for r in rows}
    right = [[(s.kind, s.start, s.end) for s in out[i]] == [(3, 5, len(text) - 5)] for i, text in homely.items()]
    assert sum(right) >= 45
    right = [[(s.kind, s.start, s.end) for s in out[i]] == [(3, 5, len(text) - 5)] for i, text in pairs.items()]
    assert sum(right) >= 45
    assert sum(len(out[i]) for i in clean) <= 2
    assert all([(s.kind, s.start, s.end) for s in out[i] if s.plain] == plain_spans(text) for i, text, _ in data[:1500] if i != 1)
    assert find_personal_data(frame.where("false")).collect() == []


def divisions(size):
    """All ways to divide words into segments of a kind and single words without one."""
    if not size:
        yield []
        return
    for n in range(1, min(size, personal_data.MAX_WORDS) + 1):
        for rest in divisions(size - n):
            yield from ([*rest, (size - n, size, kind)] for kind in range(4))
            if n == 1:
                yield rest


def test_the_best_of_all_divisions_is_chosen():
    rng = random.Random(4)
    for size in (1, 2, 3, 4, 5):
        text = " ".join(rng.choice(["7", "12", "a@b", "12.5", "(3)"]) for _ in range(size))
        (words,) = stretches(text)
        names = {(a, b): features(text[words[a][0] : words[b - 1][1]], b - a) for a in range(size) for b in range(a + 1, size + 1)}
        weights = {(kind, name): rng.gauss(0, 1) for kind in range(4) for name in {"", *(name for some in names.values() for name in some)}}
        score = lambda segments: sum(weights[kind, ""] + sum(weights[kind, name] for name in names[a, b]) for a, b, kind in segments)
        best = max(divisions(size), key=score)
        assert added_spans(text, [], weights) == sorted((kind, words[a][0], words[b - 1][1]) for a, b, kind in best)
