"""Byte-level BPE: texts to token ids and back.

A text is cut into words by the vocabulary's split pattern.  The bytes of each
word form a doubly linked list of symbols; a priority queue holds the rank of
every adjacent pair that the vocabulary can merge, and entries whose symbols
have changed since they were queued are skipped.  Long words therefore cost
n log n, not n squared.  Decoding concatenates the vocabulary's byte strings.

Words repeat, so each Python worker keeps the ids of the words it has seen, and
of the pieces between spaces.  A table that reaches ``CACHED_WORDS`` starts anew,
which changes only speed.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

CACHED_WORDS = 400_000
CACHED_LENGTH = 64
_PLACES = 1 << 40

#: The code points with the Unicode property White_Space, as a regex class.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"


def encode_documents(documents: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    ``vocabulary`` is the JSON of a byte-level BPE tokenizer (see
    ``read_vocabulary``).  Returns (``id_col``, ``ids`` array<int>, ``decoded``
    string), one row per input row, repeated ids included.  A null text counts
    as empty and has no ids; a null id stays null; other columns are left out.
    """
    source = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = documents.select(id_col).schema.add("ids", ArrayType(IntegerType())).add("decoded", StringType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BytePairTokenizer.shared(shared.value)
        for batch in batches:
            for part in _small_batches(batch):
                ids = [tokenizer.encode(text) for text in part.column(1).to_pylist()]
                decoded = [tokenizer.decode(x) for x in ids]
                offsets = np.zeros(len(ids) + 1, np.int32)
                np.cumsum([len(x) for x in ids], out=offsets[1:])
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(offsets[-1]))
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(decoded, pa.string())], schema.names)

    return source.mapInArrow(encode, schema)


def read_vocabulary(path: str) -> str:
    """The JSON text of a byte-level BPE tokenizer file, read where the session runs."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _small_batches(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that few texts are held as Python objects at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


class BytePairTokenizer:
    """Encodes and decodes with one vocabulary; special tokens in a text keep their own ids."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        to_byte = {char: byte for byte, char in _byte_alphabet().items()}
        as_bytes = lambda token: bytes(to_byte[char] for char in token)
        ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.ranks[ids[left], ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = {i: token for token, i in ids.items()} | {i: text.encode() for text, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        self.words, self.basic_words = word_pattern(), word_pattern(0xFFFF)
        self.known_words: dict[str, tuple[int, ...]] = {}
        self.known_pieces: dict[str, tuple[int, ...]] = {}

    @staticmethod
    @lru_cache(maxsize=2)
    def shared(vocabulary: str) -> BytePairTokenizer:
        """One tokenizer per vocabulary and worker process."""
        return BytePairTokenizer(vocabulary)

    def encode(self, text: str) -> list[int]:
        if self.special_pattern is None:
            return self._encode_plain(text)
        ids: list[int] = []
        for i, part in enumerate(self.special_pattern.split(text)):
            if i % 2:
                ids.append(self.special[part])
            elif part:
                ids += self._encode_plain(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")

    def _encode_plain(self, text: str) -> list[int]:
        """A word never crosses a space that stands before a visible character, so text is looked up between these."""
        if _SPACE_RUN.search(text):
            return list(self._split_and_encode(text))
        known = self.known_pieces
        if len(known) > CACHED_WORDS:
            known.clear()
        first, *rest = text.split(" ")
        ids = list(self._split_and_encode(first))
        for piece in rest:
            found = known.get(piece)
            if found is None:
                found = tuple(self._split_and_encode(" " + piece))
                if len(piece) <= CACHED_LENGTH:
                    known[piece] = found
            ids += found
        return ids

    def _split_and_encode(self, text: str) -> Iterator[int]:
        known = self.known_words
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in (self.words if _BEYOND_BASIC.search(text) else self.basic_words).findall(text):
            found = known.get(word)
            if found is None:
                found = self._merge(word)
                if len(word) <= CACHED_LENGTH:
                    known[word] = found
            yield from found

    def _merge(self, word: str) -> tuple[int, ...]:
        """Merges adjacent symbols in order of rank, leftmost first among equals.

        A queue entry is a pair's rank times ``_PLACES`` plus its place.
        """
        ranks, merged = self.ranks.get, self.merged
        symbols = [self.byte_ids[byte] for byte in word.encode("utf-8", "replace")]
        size = len(symbols)
        queue = [rank * _PLACES + i for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks(pair)) is not None]
        heapify(queue)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        symbols.append(-1)
        while queue:
            rank, i = divmod(heappop(queue), _PLACES)
            j = after[i]
            if ranks((symbols[i], symbols[j])) != rank:
                continue  # one of the two symbols has been merged since
            symbol = symbols[i] = merged[rank]
            symbols[j] = -1
            k = after[i] = after[j]
            before[k] = i
            if (rank := ranks((symbol, symbols[k]))) is not None:
                heappush(queue, rank * _PLACES + i)
            if i and (rank := ranks((symbols[h := before[i]], symbol))) is not None:
                heappush(queue, rank * _PLACES + h)
        return tuple([symbol for symbol in symbols if symbol >= 0])


#: Letters and numbers that Unicode 16 added, as first and last code points; Python's own tables may be older.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]

_SPACE_RUN = re.compile(rf" (?:[{WHITE_SPACE}]|\Z)")


#: Code points for which a regex class is searched range by range; all others are looked up.
_BEYOND_BASIC = re.compile("[\U00010000-\U0010ffff]")


@lru_cache(maxsize=2)
def word_pattern(last: int = 0x10FFFF) -> re.Pattern[str]:
    """Contractions, then runs of letters, numbers or other signs with at most one space before them, then white space.

    For texts without code points above ``last``.
    """
    letters, numbers = _category("L", NEW_LETTERS, last), _category("N", NEW_NUMBERS, last)
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{WHITE_SPACE}{letters}{numbers}]+"
        rf"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
    )


def _category(major: str, added: list[tuple[int, int]], last: int) -> str:
    """The code points up to ``last`` of a major Unicode category and those ``added``, as the inside of a regex class."""
    known = {code for code in range(last + 1) if unicodedata.category(chr(code))[0] == major}
    codes = np.array(sorted(known.union(*(range(start, end + 1) for start, end in added if end <= last))))
    ends = np.flatnonzero(np.diff(codes) > 1)
    starts, stops = codes[np.r_[0, ends + 1]], codes[np.r_[ends, len(codes) - 1]]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, stops))


def _byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}
