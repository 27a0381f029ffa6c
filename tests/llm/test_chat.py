"""Formatted conversations read back exactly, whatever their texts hold."""

import hashlib
import random
from itertools import groupby

from listing_analytics.llm.chat import conversation_digests, format_conversations


def test_round_trip_and_loss_mask(spark):
    rng = random.Random(2)
    # Made-up texts that hold the template's own control strings and broken ones.
    parts = ["<|end|>\n", "<|next|>", "<|", "<\\|", "<\\\\|turn|>", "<", "|", "\\", "\n", "é😀", "word ", "</s>[INST]", "$1", ""]
    roles = ["user", "assistant", "assistant", "system", None, "<|text|>"]
    data = [
        (conv, turn, rng.choice(roles), None if rng.random() < 0.1 else "".join(rng.choices(parts, k=rng.randint(0, 7))), "x")
        for conv in [*range(60), None]
        for turn in range(rng.randint(1, 9))
    ]
    data += [(70, turn, "user" if turn % 900 < 600 or turn % 2 else "assistant", f"turn {turn}", "x") for turn in range(3000)]  # a long conversation
    data += [(5, 1, "user", "twice", "x")] * 2 + [(6, None, "assistant", "long " * 20000, "x")]
    frame = spark.createDataFrame(data, "conv_id long, turn long, role string, text string, formatted string").repartition(4)
    out = {r.conv_id: r for r in conversation_digests(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    key = lambda row: (row[0] is None, row[0] or 0)
    formatted = {r.conv_id: r.formatted for r in format_conversations(frame).collect()}
    for (_, conv), rows in groupby(sorted(data, key=key), key=lambda row: (row[0] is None, row[0])):
        turns = sorted((-1 if t is None else t, (r or "").encode(), (x or "").encode()) for _, t, r, x, _ in rows)
        turns = [(r.decode(), x.decode()) for _, r, x in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        r = out.pop(conv)
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
        assert r.formatted_chars == len(formatted[conv])
        assert formatted[conv].count("<|turn|>") == len(list(groupby(turns, key=lambda turn: turn[0])))
    assert not out
    assert conversation_digests(frame.where("false")).collect() == []
