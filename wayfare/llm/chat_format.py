"""Chat logs to training text: events are folded into messages, then rendered.

A log holds events, not messages: texts arrive in pieces, are edited and
generated anew.  Folding replays each conversation's events in sequence.  The
messages that remain are written between control strings, with a mask over
what a model should learn.  Texts are escaped, so nothing a user writes can pass
for a control string, and the output can be read back exactly.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is ``<start>role<text>text<end>``.
START, TEXT, END = "<start>", "<text>", "<end>"
#: The role whose texts lie under the loss mask.
LEARNED = "assistant"
#: Turns that are rendered together before a conversation is put together.
TURNS_TOGETHER = 256

_FIRST = -(1 << 62)


def escape(text: Column) -> Column:
    """Put a backslash after every ``<``, ``[`` and backslash, which breaks up any control string."""
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Replay ``events(conv_id, seq, turn, kind, role, text)`` into messages ``(conv_id, turn, role, text)``.

    Kinds: ``start`` opens a turn, ``delta`` adds to its text, ``edit``
    replaces the text, and ``regenerate`` empties it for the deltas that
    follow and voids all later turns so far.  Unknown kinds count as
    ``delta``.  A null text is empty, a null turn is the first, and a null
    ``seq`` precedes all others; events equal in ``seq`` are taken by kind,
    role and text.  The role is the last one given for the turn.  A turn
    whose events are all void is gone.  Events with a null ``conv_id`` form
    one conversation.
    """
    seq, turn = F.coalesce("seq", F.lit(_FIRST)), F.coalesce("turn", F.lit(_FIRST))
    events = events.select("conv_id", seq.alias("seq"), turn.alias("turn"), "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    # First each turn by itself, so that a long log is gathered in small parts.
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("role", F.lit("")).alias("role"), "text")
    turns = events.groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_list(event)).alias("events"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("regenerated"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    void = F.coalesce(F.max("regenerated").over(earlier), F.lit(_FIRST - 1))
    turns = turns.withColumn("void", void).withColumn("live", F.filter("events", lambda e: e["seq"] > F.col("void")))
    new = F.transform("live", lambda e, i: F.when(e["kind"].isin("start", "edit", "regenerate"), i).otherwise(0))
    kept = F.slice("live", F.array_max(new) + 1, F.size("live"))
    roles = F.filter(F.transform("live", lambda e: e["role"]), lambda r: r != "")
    return turns.filter(F.size("live") > 0).select(
        "conv_id",
        "turn",
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learned: str = LEARNED) -> DataFrame:
    """Render ``messages(conv_id, turn, role, text)``: one row ``(conv_id, formatted, loss_mask)`` per conversation.

    ``loss_mask`` lists stretches of ``formatted`` as ``start`` and ``length``
    in code points: the escaped texts of the role ``learned``, in order.
    Messages with a null ``conv_id`` form one conversation.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    turns = messages.select(
        "conv_id",
        "turn",
        F.floor(F.col("turn") / TURNS_TOGETHER).alias("part"),
        F.concat(head, body, F.lit(END)).alias("shown"),
        F.length(head).alias("skip"),
        F.when(F.col("role") == learned, F.length(body)).alias("learned"),
    )
    turn = F.struct("turn", "shown", "skip", "learned")
    parts = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    parts = parts.select(
        "conv_id",
        "part",
        F.array_join("turns.shown", "").alias("shown"),
        F.transform("turns", lambda t: F.struct(F.length(t["shown"]).alias("size"), t["skip"].alias("skip"), t["learned"].alias("learned"))).alias("sizes"),
    )
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "shown", "sizes"))).alias("parts"))
    sizes = F.flatten("parts.sizes")
    before = F.posexplode(sizes).alias("place", "turn")
    # Where each learned text begins: the sizes of all turns before it and its own head.
    masks = whole.select("conv_id", before).withColumn(
        "start", F.sum("turn.size").over(Window.partitionBy("conv_id").orderBy("place")) - F.col("turn.size") + F.col("turn.skip")
    )
    mask = F.struct("start", F.col("turn.learned").alias("length"))
    masks = masks.groupBy(F.col("conv_id").alias("masked")).agg(F.array_sort(F.collect_list(F.when(F.col("turn.learned").isNotNull(), mask))).alias("loss_mask"))
    shown = whole.select("conv_id", F.array_join("parts.shown", "").alias("formatted"))
    return shown.join(masks, F.col("conv_id").eqNullSafe(F.col("masked"))).drop("masked")


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as ``array<struct<role, text>>``, unescaped."""
    shown = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(
        shown,
        lambda t: F.struct(
            unescape(F.substring(F.substring_index(t, TEXT, 1), len(START) + 1, 1 << 30)).alias("role"),
            unescape(F.substring_index(t, TEXT, -1)).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped and put together."""
    return F.array_join(F.transform(loss_mask, lambda m: unescape(F.substring(formatted, (m["start"] + 1).cast("int"), m["length"]))), "")
