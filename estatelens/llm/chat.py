"""Chat formatting: typed content parts flattened into one training string per conversation.

Format: <|turn|>role<|says|>content<|end|> for every turn.  Content is text, with
<|image|>, <|audio|> and <|document|> standing for attachments in their order.
Texts can't forge these marks, not even across two parts: every "|" inside a
text or role is doubled, which ``unescaped`` takes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

#: Tokens that a placeholder expands to, for each unit of a part's extent: image pixels, audio seconds, document pages.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 1000.0}

PARTS = "array<struct<type string, text string, uri string, extent double>>"


def escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("|"), F.lit("||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("||"), F.lit("|"))


def text_parts(text: Column) -> Column:
    """A message of plain text as typed parts."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text"), text, null, null)).cast(PARTS)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    ``parts`` lists the typed parts of a message (see ``PARTS``); null lists,
    texts and roles count as empty.  A part of an unknown type is written as
    text.  Rows that tie in ``turn`` follow role and parts, and repeated rows
    stay.  Other columns are ignored.  Returned columns:

    * segments: (text, in_loss) in order.  Their texts joined are the training
      string; the loss counts those of assistant texts.
    * attachments: (type, uri, tokens) in the order of their placeholders, with
      the tokens each expands to; attachment_tokens is their sum.

    A conversation is one string, so it must fit into one row.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(F.filter(t["parts"], _attached), _reference)))
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", _visit)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def _attached(part: Column) -> Column:
    return part["type"].isin(*TOKENS_PER_UNIT)


def _reference(part: Column) -> Column:
    per_unit = F.lit(0.0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        per_unit = F.when(part["type"] == kind, F.lit(tokens)).otherwise(per_unit)
    tokens = F.greatest(F.ceil(F.coalesce(part["extent"], F.lit(0.0)) * per_unit), F.lit(1))
    return F.struct(part["type"].alias("type"), part["uri"].alias("uri"), tokens.cast("long").alias("tokens"))


def _visit(turn: Column) -> Column:
    """Segments of a turn: its opening, its parts and its end."""

    def mark(text: Column) -> Column:
        return F.array(F.struct(text.alias("text"), F.lit(False).alias("in_loss")))

    def part(p: Column) -> Column:
        attached = F.coalesce(_attached(p), F.lit(False))
        text = F.when(attached, F.concat(F.lit("<|"), p["type"], F.lit("|>"))).otherwise(escaped(p["text"]))
        return F.struct(text.alias("text"), ((turn["role"] == "assistant") & ~attached).alias("in_loss"))

    opening = F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(SAYS))
    return F.concat(mark(opening), F.transform(turn["parts"], part), mark(F.lit(END)))


def formatted(segments: Column) -> Column:
    """The training string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """(role, content) of every turn, parsed from a training string; placeholders stay in the content."""
    whole = F.filter(F.split(text, r"<\|end\|>", -1), lambda t: t != "")

    def turn(t: Column) -> Column:
        sides = F.split(F.substring(t, len(TURN) + 1, 2**31 - 1), r"<\|says\|>", -1)
        return F.struct(unescaped(sides[0]).alias("role"), unescaped(sides[1]).alias("content"))

    return F.transform(whole, turn)


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Lengths and checksums of all conversations (conv_id, turn, role, text), read back from their training strings."""
    messages = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    strings = format_conversations(messages).select("conv_id", formatted(F.col("segments")).alias("string"), loss_text(F.col("segments")).alias("loss"))
    turns = strings.withColumn("turns", read_turns(F.col("string")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("string").cast("long").alias("formatted_chars"),
    )
