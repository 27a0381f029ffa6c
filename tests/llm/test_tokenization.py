"""Byte-pair encoding against the tokenizers library, and its Spark operator on odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from listing_analytics.llm.tokenization import BytePairTokenizer, encode_documents, read_vocabulary, word_pattern

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

# Made up for the test: white space, contractions, special tokens and long words.
TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b", "\n\n a\n b \n", "it's we'll I'D '", "<|endoftext|>x <|endoftext|>",
    "1234 5a6 ½ Ⅷ", "naïve Straße été 漢字 😀😀 ​", "a\x1cb\x85c\xa0d　e", "tab\t\tx \t y", "x" * 5000,
    "ab" * 3000 + " " * 500 + "z", "!!!??? ... ,,a", "\r\n\r\n", "token = \"0b96a8c8\" %%% ###",
]


@pytest.fixture(scope="module")
def pair():
    return BytePairTokenizer(read_vocabulary(PATH)), tokenizers.Tokenizer.from_file(PATH)


def test_ids_and_decoded_text_equal_the_library(pair):
    ours, theirs = pair
    rng = random.Random(5)
    alphabet = "ab cd  \n'sé9,.t🙂ß"
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids, text
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False) == text


def test_operator_keeps_every_row(spark):
    rows = [(i % 15, text, "x") for i, text in enumerate(TEXTS)] + [(None, "a", "x"), (3, None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = encode_documents(documents, read_vocabulary(PATH)).collect()
    assert sorted((r.doc_id or -1, r.decoded) for r in out) == sorted((i or -1, t or "") for i, t, _ in rows)
    assert encode_documents(documents.where(F.lit(False)), read_vocabulary(PATH)).collect() == []


def test_every_character_splits_words_as_the_tokenizers_library_does():
    library = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    ours, theirs = (
        [[len(split(first + character)) for first in "a1!"] for character in characters]
        for split in (word_pattern().findall, library.pre_tokenize_str)
    )
    assert [hex(ord(c)) for c, a, b in zip(characters, ours, theirs) if a != b] == []
    basic = word_pattern(0xFFFF).findall
    assert all([len(basic(first + c)) for first in "a1!"] == a for c, a in zip(characters, ours) if c <= "\uffff")
