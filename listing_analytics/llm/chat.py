"""Chat formatting: conversations as single training texts with a loss mask.

A formatted conversation is a series of blocks, one per run of turns by the same
role: ``<|turn|>role<|text|>first text<|next|>next text<|end|>`` and a line
break.  ``<|`` inside a role or text gets a backslash in between, and one more
where there already are some, so that it can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 256
RUNS = "array<struct<first: int, size: int>>"
SPANS = "array<struct<start: bigint, length: bigint>>"
TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(conversations: DataFrame, *, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``loss_mask``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows with
    the same turn are ordered by role and text, repeated rows are turns of their
    own, and a null role or text counts as empty.  The mask lists the texts of
    ``learn_role`` as (``start``, ``length``) in characters, start from 0.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    collected = conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    blocks = F.transform(_runs(F.col("turns")), lambda run: _block(F.slice("turns", run["first"], run["size"])))
    blocks = collected.select("conv_id", blocks.alias("blocks"))
    return blocks.select(
        "conv_id",
        F.array_join(F.transform("blocks", lambda block: block["formatted"]), "").alias("formatted"),
        _spans(F.col("blocks"), learn_role).alias("loss_mask"),
    )


def scan(items: Column, state: Column, results: str, step) -> Column:
    """The ``results`` (an array type) that ``step(state, item)`` adds along an array while it hands on the state.

    ``step`` returns the next state and an array of results.  Results are gathered in chunks, so
    that long arrays are not copied once per item.
    """
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / CHUNK)), lambda i: F.slice(items, (i * CHUNK + 1).cast("int"), F.lit(CHUNK)))
    nothing = F.array().cast(results)

    def add(sofar: Column, item: Column) -> Column:
        after, new = step(sofar["state"], item)
        return F.struct(after.alias("state"), F.concat(sofar["results"], new).alias("results"))

    # The array of one item names the result of a chunk, so that it is computed once.
    def add_chunk(sofar: Column, chunk: Column) -> Column:
        inner = F.aggregate(chunk, F.struct(sofar["state"].alias("state"), nothing.alias("results")), add)
        return F.aggregate(F.array(inner), sofar, lambda before, one: F.struct(one["state"].alias("state"), F.concat(before["results"], one["results"]).alias("results")))

    return F.aggregate(chunks, F.struct(state.alias("state"), nothing.alias("results")), add_chunk)["results"]


def _runs(turns: Column) -> Column:
    """Adjacent turns by the same role: the place of the ``first``, from 1, and their number, ``size``."""
    closing = F.struct(F.lit(None).cast("string").alias("role"))
    roles = F.concat(F.transform(turns, lambda turn: F.struct(turn["role"].alias("role"))), F.array(closing))
    start = F.struct(F.get(turns, F.lit(0))["role"].alias("role"), F.lit(1).alias("first"), F.lit(1).alias("place"))

    def step(state: Column, turn: Column):
        same = state["role"].eqNullSafe(turn["role"])
        first = F.when(same, state["first"]).otherwise(state["place"])
        after = F.struct(turn["role"].alias("role"), first.alias("first"), (state["place"] + 1).alias("place"))
        run = F.struct(state["first"].alias("first"), (state["place"] - state["first"]).alias("size"))
        return after, F.when(same, F.array().cast(RUNS)).otherwise(F.array(run))

    return scan(roles, start, RUNS, step)


def _block(turns: Column) -> Column:
    """Turns by one role as formatted text, with the lengths of its head and of each escaped text."""
    role = F.get(turns, F.lit(0))["role"]
    head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    texts = F.transform(turns, lambda turn: escape(turn["text"]))
    formatted = F.concat(head, F.array_join(texts, NEXT), F.lit(END))
    return F.struct(role.alias("role"), formatted.alias("formatted"), F.length(head).alias("head"), F.transform(texts, F.length).alias("lengths"))


def _spans(blocks: Column, learn_role: str) -> Column:
    """Where the texts of ``learn_role`` stand in the joined blocks."""

    def lengths(block: Column) -> Column:
        last = F.size(block["lengths"]) - 1
        return F.transform(block["lengths"], lambda length, i: F.struct(
            F.when(i == 0, block["head"]).otherwise(len(NEXT)).cast("long").alias("before"),
            length.cast("long").alias("length"),
            F.when(i == last, len(END)).otherwise(0).cast("long").alias("after"),
            (block["role"] == learn_role).alias("learned"),
        ))

    def step(end: Column, text: Column):
        start = end + text["before"]
        span = F.array(F.struct(start.alias("start"), text["length"].alias("length")))
        return start + text["length"] + text["after"], F.when(text["learned"], span).otherwise(F.array().cast(SPANS))

    return scan(F.flatten(F.transform(blocks, lengths)), F.lit(0).cast("long"), SPANS, step)


def read_back(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        texts = F.split(F.substr(block, F.length(role) + F.lit(len(TEXT) + 1)), r"<\|next\|>", -1)
        own = unescape(F.substr(role, F.lit(len(TURN) + 1)))
        return F.transform(texts, lambda text: F.struct(own.alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns_of))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of all turns and of the learned text, read back from the formatted conversations."""
    formatted = format_conversations(conversations).withColumn("turns", read_back(F.col("formatted")))
    learned = F.transform("loss_mask", lambda m: unescape(F.substr("formatted", (m["start"] + 1).cast("int"), m["length"].cast("int"))))
    formatted = formatted.withColumn("learned", F.array_join(learned, ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
