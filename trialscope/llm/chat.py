"""Conversations as one marked-up training text each, with a loss mask and attachment records.

A turn's content is a list of typed parts. Texts go in as they are, with control strings escaped;
images, audio and documents leave a placeholder in their order, and their reference and the number
of tokens that they expand to are recorded. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Second characters of control strings, of this template and of common others, where a backslash
#: goes in; a backslash of the text itself is doubled.
_CONTROL = r"(\\|(?<=<)(?:\||/?s>|</?SYS>|/SYS>)|(?<=\[)/?INST\])"
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    """The text without any control string; ``unescape`` gives it back exactly."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """Content of a turn that is one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))).cast(PARTS_TYPE)


def _flattened(parts: Column) -> Column:
    """Text of the parts in order; any part that isn't text becomes ``<|kind|>``."""
    is_text = lambda p: F.coalesce(p["kind"], F.lit("text")) == "text"
    # Texts are escaped once joined: two of them can hold the halves of a control string.
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    visit = lambda seen, p: F.when(is_text(p), F.struct(seen["done"].alias("done"), F.concat(seen["text"], F.coalesce(p["text"], F.lit(""))).alias("text"))).otherwise(
        F.struct(F.concat(seen["done"], escape(seen["text"]), F.lit("<|"), escape(p["kind"]), F.lit("|>")).alias("done"), F.lit("").alias("text"))
    )
    flat = F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))
    return F.coalesce(flat, F.lit(""))


def _attachments(parts: Column) -> Column:
    """``kind, ref, tokens`` of each part that isn't text; unknown kinds count one token a unit."""
    per_unit = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    record = lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"),
        (F.coalesce(p["units"], F.lit(1)) * F.coalesce(F.try_element_at(per_unit, p["kind"]), F.lit(1))).cast("long").alias("tokens"),
    )
    return F.coalesce(F.transform(F.filter(parts, lambda p: p["kind"] != "text"), record), F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>"))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from rows of ``conv_id, turn, role, parts``.

    ``formatted`` is the whole text; ``loss`` lists ``turn, begin, length`` of what is learned, in
    code points from the start of that turn's markup; ``attachments`` lists ``turn, kind, ref,
    tokens`` in order of the placeholders. Rows count by ``turn``, then role and text, nulls first;
    repeated rows stay. Null roles and contents are empty, and a null ``conv_id`` is a conversation.
    """
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), _flattened(F.col("parts")).alias("body"), _attachments(F.col("parts")).alias("attached"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    rows = rows.withColumn("place", F.row_number().over(order) - 1).withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("markup"), "role", F.length("head").alias("begin"), F.length("body").alias("length"), "attached")
    per = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    span = lambda t: F.struct(t["place"].alias("turn"), t["begin"].alias("begin"), t["length"].alias("length"))
    place = lambda t: F.transform(t["attached"], lambda a: F.struct(t["place"].alias("turn"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))
    return per.select(
        "conv_id",
        F.array_join(F.col("turns.markup"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == learn_from), span).alias("loss"),
        F.flatten(F.transform("turns", place)).alias("attachments"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: turns and learned text recovered from the markup alone.

    ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline for each turn), ``loss_chars,
    loss_sha256`` (all learned text) and ``formatted_chars``.
    """
    pieces = F.split("formatted", r"(?<=<\|end\|>)", -1)
    cut = formatted.withColumn("pieces", F.filter(pieces, lambda p: p != ""))
    role = lambda p: unescape(F.substring_index(F.substring(p, len(TURN) + 1, 1 << 30), TEXT, 1))
    text = lambda p: unescape(F.regexp_replace(p, r"(?s)^.*?<\|text\|>|<\|end\|>$", ""))
    said = F.array_join(F.transform("pieces", lambda p: F.concat(role(p), F.lit("\n"), text(p), F.lit("\n"))), "")
    learned = F.transform("loss", lambda s: unescape(F.substring(F.get("pieces", s["turn"]), s["begin"] + 1, s["length"])))
    cut = cut.withColumn("learned", F.array_join(learned, ""))
    return cut.select(
        "conv_id", F.size("pieces").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
