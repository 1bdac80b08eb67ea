"""Rebuild conversations from their event logs and write them as training text.

A turn is written as ``<|role|>``, a line break, its text, and ``<|end|>``
between line breaks. Roles and texts have a backslash before each backslash and
bar, so no text can look like a control string, and taking the backslashes away
gives back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
_END = "\n<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\|])", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into the messages that a reader would see at its end.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and
    ``text``. Kind ``delta`` appends to a message; every other kind, such as
    ``message``, ``edit`` or ``regenerate``, starts its text afresh. A message
    stands where its first event stood and has the role of its last start.
    Events of one message with the same ``seq`` are taken by kind, starts
    last, then text; null texts count as empty.
    """
    message = Window.partitionBy("conv_id", "message")
    delta = F.coalesce(F.col("kind") == "delta", F.lit(False))
    order = [F.col("seq"), delta.desc(), F.col("text"), F.col("role")]
    return (
        events.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("place", F.min("seq").over(message))
        .withColumn("step", F.row_number().over(message.orderBy(*order)))
        .withColumn("start", F.max(F.when(~delta, F.col("step"))).over(message))
        .where(F.col("step") >= F.coalesce("start", F.lit(1)))
        .groupBy("conv_id", "message", "place")
        .agg(F.sort_array(F.collect_list(F.struct("step", "role", "text"))).alias("parts"))
        .select("conv_id", "place", "message", F.col("parts")[0]["role"].alias("role"), F.array_join("parts.text", "").alias("text"))
    )


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: its ``formatted`` text and the ``learned`` spans in it.

    ``messages`` has ``conv_id``, ``place``, ``message``, ``role`` and ``text``;
    places order a conversation, then message keys. Spans are 0-based starts
    and lengths in characters. A conversation becomes one string, so it must
    fit in a row; its messages meet only for that last step. Null roles and
    texts count as empty, and null ``conv_id`` is a conversation of its own.
    """
    before = Window.partitionBy("conv_id").orderBy("place", "message").rowsBetween(Window.unboundedPreceding, -1)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head, body = F.concat(F.lit("<|"), escaped(role), F.lit("|>\n")), escaped(text)
    turns = (
        messages.select("conv_id", "place", "message", head.alias("head"), body.alias("body"), (role == LEARNED_ROLE).alias("learn"))
        .withColumn("turn", F.concat("head", "body", F.lit(_END)))
        .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head"))
        .withColumn("span", F.when(F.col("learn"), F.struct(F.col("start"), F.length("body").cast("long").alias("length"))))
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "message", "turn", "span"))).alias("turns"))
    return whole.select(
        "conv_id", F.array_join("turns.turn", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("learned")
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read conversations back: ``turns`` with role and text, and the ``learned_text`` under the spans."""
    turn = r"(?s)^<\|((?:[^\\|]|\\.)*)\|>\n(.*)$"
    written_turns = F.filter(F.split("formatted", r"\n<\|end\|>\n"), lambda t: t != "")
    return formatted.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.transform(
            written_turns,
            lambda t: F.struct(
                unescaped(F.regexp_extract(t, turn, 1)).alias("role"), unescaped(F.regexp_extract(t, turn, 2)).alias("text")
            ),
        ).alias("turns"),
        F.array_join(
            F.transform("learned", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
        ).alias("learned_text"),
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests per conversation."""
    back = read_chats(formatted)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def turns_as_events(conversations: DataFrame) -> DataFrame:
    """A log with one event per row of a table of finished turns (``conv_id``, ``turn``, ``role``, ``text``).

    Each row is a message of its own, also where turns repeat; those are
    ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        "conv_id", F.row_number().over(order).alias("seq"), F.lit("message").alias("kind"), "role", "text"
    ).withColumn("message", F.col("seq"))
