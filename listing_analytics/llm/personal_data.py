"""Personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns with checks find the plain cases.  A semi-Markov conditional random
field adds others, such as phone numbers without a country code.  It looks at
stretches of words with digits or @, gives every segment of up to ``MAX_WORDS``
words a score per kind from features of the whole segment, and picks the best
division of the stretch into segments and single words by dynamic programming.  It
learns from the plain cases of a bounded sample and from altered copies of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import exp, inf, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MAX_WORDS = 8
MAX_STRETCHES = 2_000
Span = tuple[int, int, int]  # number of the kind, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEED = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_REPEATED = re.compile(r"([^9 ])\1+")
_EDGE = ".,;:!?#$%&*\"'=<>|"


def find_personal_data(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans in every whole text (null: empty).

    Returns (``id_col``, ``spans``), one row per input row.  A span has ``kind``
    (its place in ``KINDS``), ``start`` and ``end`` in code points, end exclusive,
    and ``plain``, true for those that the fixed patterns find.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(_train(texts))
    schema = "array<struct<kind:int,start:int,`end`:int,plain:boolean>>"

    @F.pandas_udf(schema)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[(*s, True) for s in plain] + [(*s, False) for s in more] for plain, more in map(found, batch)], dtype=object)

    def found(text: str) -> tuple[list[Span], list[Span]]:
        plain = plain_spans(text)
        return plain, added_spans(text, plain, shared.value)

    return texts.select(F.col("id").alias(id_col), spans("text").alias("spans"))


def plain_spans(text: str) -> list[Span]:
    """Leftmost matches that do not overlap others of their kind, without those that fail their check."""
    spans: list[Span] = []
    at, taken = text.find("@"), 0
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        taken = domain.end() if domain else at + 1
        if domain:
            spans.append((0, start, taken))
        at = text.find("@", taken)
    if _SEED.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if _octets(m[0])]
        spans += [(2, *m.span()) for m in _CARD.finditer(text) if _luhn(m[0])]
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= _digits(m[0]) <= 15]
    return spans


def _digits(text: str) -> int:
    return sum("0" <= char <= "9" for char in text)


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _luhn(text: str) -> bool:
    digits = [int(char) for char in reversed(text) if "0" <= char <= "9"]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])) % 10 == 0


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or @, as the words' places without punctuation around them."""
    run: list[tuple[int, int]] = []
    seed = _SEED.search(text)
    while seed:
        start = max(text.rfind(space, run[-1][1] if run else 0, seed.start()) for space in " \n\t") + 1
        start = max(start, run[-1][1] if run else 0)
        word = _WORD.search(text, start)
        if run and text[run[-1][1] : word.start()].strip(_EDGE + " "):
            yield run
            run = []
        inner = word[0].strip(_EDGE)
        begin = word.start() + word[0].find(inner)
        run.append((begin, begin + len(inner)))
        seed = _SEED.search(text, word.end())
    if run:
        yield run


def features(segment: str, words: int) -> list[str]:
    """What a whole segment looks like."""
    digits = _digits(segment)
    shape = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", segment))
    out = [f"shape {_REPEATED.sub(r'\1', shape)}", f"digits {min(digits, 20)}", f"words {words}", f"letters {'a' in shape}", f"at {segment.count('@')}"]
    if digits >= 13:
        out.append(f"luhn {_luhn(segment)}")
    if segment.count(".") == 3 and "a" not in shape:
        out.append(f"octets {re.fullmatch('[0-9.]+', segment) is not None and all(segment.split('.')) and _octets(segment)}")
    return out


def _segments(text: str, words: list[tuple[int, int]]) -> list[list[tuple[int, list[str]]]]:
    """For every word, the segments that end there: their number of words and features."""
    return [
        [(n, features(text[words[end - n][0] : words[end - 1][1]], n)) for n in range(1, min(MAX_WORDS, end) + 1)]
        for end in range(1, len(words) + 1)
    ]


def added_spans(text: str, plain: list[Span], weights: dict[tuple[int, str], float]) -> list[Span]:
    """Segments of the best division of every stretch, but for those that overlap a plain span."""
    spans: list[Span] = []
    taken = sorted((start, end) for _, start, end in plain)
    for words in stretches(text):
        best, back = [0.0], [(1, -1)]
        for end, segments in enumerate(_segments(text, words), 1):
            choices = [(best[end - 1], 1, -1)]
            for n, names in segments:
                choices += [(best[end - n] + _score(weights, kind, names), n, kind) for kind in range(len(KINDS))]
            score, n, kind = max(choices)
            best.append(score)
            back.append((n, kind))
        end = len(words)
        while end:
            n, kind = back[end]
            if kind >= 0:
                start, stop = words[end - n][0], words[end - 1][1]
                if start < stop and not any(a < stop and start < b for a, b in taken):
                    spans.append((kind, start, stop))
            end -= n
    return sorted(spans)


def _score(weights: dict[tuple[int, str], float], kind: int, names: list[str]) -> float:
    return weights.get((kind, ""), 0.0) + sum(weights.get((kind, name), 0.0) for name in names)


def _train(texts: DataFrame) -> dict[tuple[int, str], float]:
    """Weights fitted to at most ``MAX_STRETCHES`` stretches, those with the lowest hash."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [text[words[0][0] - (words[0][0] > 0) : words[-1][1]][:500] for text in batch["text"] for words in stretches(text)]
            yield pd.DataFrame({"stretch": rows}, dtype=object)

    found = texts.select("text").mapInPandas(sample, "stretch string").distinct()
    rows = found.orderBy(F.xxhash64("stretch"), "stretch").limit(MAX_STRETCHES).collect()
    examples = []
    for (text,) in rows:
        plain = plain_spans(text)
        examples.append((text, plain))
        if len(plain) == 1 and plain[0][0] == 3:  # the same number as people write it at home
            number = text[plain[0][1] : plain[0][2]].split(" ", 1)[-1].lstrip("+")
            pairs = " ".join(re.findall("..?", "0" + "".join(re.findall("[0-9]", number))[1:]))
            for copy in (number, number.replace("(", "").replace(")", ""), re.sub(r"[() -]+", ".", number).strip("."), pairs):
                if not plain_spans(copy) and _digits(copy) >= 9:
                    examples.append((copy, [(3, 0, len(copy))]))
    return fit(examples)


def fit(examples: list[tuple[str, list[Span]]], epochs: int = 6, rate: float = 0.3) -> dict[tuple[int, str], float]:
    """Stochastic gradient steps on the likelihood of the right divisions, with steps scaled per weight."""
    weights: dict[tuple[int, str], float] = defaultdict(float)
    squares: dict[tuple[int, str], float] = defaultdict(lambda: 1e-6)
    prepared = []
    for text, spans in examples:
        for words in stretches(text):
            ends = {min(end, len(text)): (kind, start) for kind, start, end in spans}
            right = {(i, n): ends[stop][0] for i, (_, stop) in enumerate(words, 1) if stop in ends
                     for n in range(1, min(MAX_WORDS, i) + 1) if abs(words[i - n][0] - ends[stop][1]) <= 1}
            prepared.append((_segments(text, words), right))
    for _ in range(epochs):
        for segments, right in prepared:
            slopes: dict[tuple[int, str], float] = defaultdict(float)
            for end, n, kind, names, share in _marginals(segments, weights):
                slope = share - (right.get((end, n)) == kind)
                if abs(slope) > 1e-4:
                    for name in ("", *names):
                        slopes[kind, name] += slope
            for key, slope in slopes.items():
                squares[key] += slope * slope
                weights[key] -= rate * slope / squares[key] ** 0.5
    return dict(weights)


def _marginals(segments: list, weights: dict) -> Iterator[tuple[int, int, int, list[str], float]]:
    """The probability of every segment of every kind, over all divisions of a stretch."""
    size = len(segments)
    scores = [[(n, kind, names, _score(weights, kind, names)) for n, names in ending for kind in range(len(KINDS))] for ending in segments]
    forward = [0.0] + [-inf] * size
    for end in range(1, size + 1):
        forward[end] = _log_sum([forward[end - 1], *(forward[end - n] + score for n, _, _, score in scores[end - 1])])
    after: list[list[float]] = [[] for _ in range(size)] + [[0.0]]
    for end in range(size, 0, -1):
        total = _log_sum(after[end])
        after[end - 1].append(total)
        for n, kind, names, score in scores[end - 1]:
            after[end - n].append(total + score)
            yield end, n, kind, names, exp(min(forward[end - n] + score + total - forward[size], 0.0))


def _log_sum(values: list[float]) -> float:
    most = max(values)
    return most + log(sum(exp(value - most) for value in values))
