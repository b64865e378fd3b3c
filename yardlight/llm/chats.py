"""Render logged conversations for training, once each, with built-in functions only.

A service that logs the whole conversation with every request leaves many snapshots, each the beginning of the
next. Training on all of them would repeat the early turns, so only the conversations that no other one continues
are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    md5,
    replace,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from yardlight.llm.frames import ranked
from yardlight.operators.joins import lookup_join
from yardlight.session import materialize

# Two independent 64-bit hashes, so that no two prefixes in any log collide by chance.
HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``start``, its role, a line feed, its text, ``end`` and a line feed."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def defused(self, text: Column) -> Column:
        """The text with a space inside each marker, so that it cannot open or close a turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """For each distinct turn: ``conv_id``, ``block`` and the ``prefix``, the turns up to it as a rank and hashes.

    Each turn is hashed with its position and folded into the hash before it by exclusive or. That fold can be
    resumed at any block, so no task needs a whole conversation.
    """
    digests = materialize(
        turns.select("conv_id", "block", "turn", "role", "digest").distinct()
    )
    positioned = ranked(
        digests,
        digests.groupBy("conv_id", "block").count(),
        ["conv_id"],
        ["turn", "role", "digest"],
    )
    hashes = (
        xxhash64(lit(lane), "rank", "role", "digest").alias(lane)
        for lane in HASH_COLUMNS
    )
    hashed = materialize(
        positioned.select(struct("conv_id", "block").alias("place"), "rank", *hashes)
    )

    earlier = (
        Window.partitionBy("place.conv_id")
        .orderBy("place.block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resumed = (
        hashed.groupBy("place")
        .agg(*(bit_xor(lane).alias(lane) for lane in HASH_COLUMNS))
        .select(
            "place",
            struct(
                *(bit_xor(lane).over(earlier).alias(lane) for lane in HASH_COLUMNS)
            ).alias("before"),
        )
    )
    so_far = Window.partitionBy("place").orderBy("rank")
    rolling = (
        bit_xor(lane).over(so_far).bitwiseXOR(zeroifnull(f"before.{lane}")).alias(lane)
        for lane in HASH_COLUMNS
    )
    return hashed.join(resumed, "place").select(
        "place.*", struct("rank", *rolling).alias("prefix")
    )


def find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """The smallest ``conv_id`` and the number of ``copies`` of every conversation that no longer one begins with."""
    whole = prefixes.groupBy("conv_id").agg(F.max("prefix").alias("whole"))
    continued = (
        lookup_join(prefixes, whole, ["conv_id"], "inner")
        .filter("prefix != whole")
        .select("prefix")
        .distinct()
    )
    distinct = whole.groupBy(col("whole").alias("prefix")).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    return distinct.join(continued, "prefix", "left_anti").drop("prefix")


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """The text of an array of turns, and the spans of the trained role's texts with their end markers."""

    def header(turn: Column) -> Column:
        return concat(lit(template.start), turn["role"], lit("\n"))

    def advanced(state: Column, turn: Column) -> Column:
        start = state["at"] + length(header(turn))
        end = start + length(turn["text"]) + len(template.end)
        longer = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, longer).otherwise(
            state["spans"]
        )
        return struct((end + 1).alias("at"), spans.alias("spans"))

    texts = transform(
        turns, lambda turn: concat(header(turn), turn["text"], lit(f"{template.end}\n"))
    )
    nothing = struct(lit(0), array()).cast(
        "struct<at: int, spans: array<struct<start: int, end: int>>>"
    )
    return array_join(texts, ""), aggregate(turns, nothing, advanced)["spans"]


def format_chats(
    turns: DataFrame, template: ChatTemplate | None = None, turns_per_part: int = 1024
) -> DataFrame:
    """Collapse and render the conversations in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, ``n_turns``, ``text``, the ``trained_spans`` in code points, and the number
    of equal conversations, ``copies``, of which the smallest id stays. Every ``turns_per_part`` turn numbers begin
    a new part, so that no row grows without bound; a conversation's parts, in order, make up its text.

    Conversations are compared by their roles and texts in order, whatever their turn numbers. Repeated rows count
    once. Null turn numbers come first, and tied turns sort by role and a digest of the text. A null text is empty
    and a null role is the template's ``missing_role``. Rows without ``conv_id`` belong to no conversation. Other
    columns are ignored, and no rows give no rows.
    """
    template = template or ChatTemplate()
    text = template.defused(coalesce("text", lit("")))
    cleaned = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        call_function(
            "div", greatest("turn", lit(0)).cast("long"), lit(turns_per_part)
        ).alias("block"),
        "turn",
        template.defused(coalesce("role", lit(template.missing_role))).alias("role"),
        unhex(md5(text)).alias("digest"),
        text.alias("text"),
    )
    prefixes = materialize(compute_prefix_hashes(cleaned))
    kept = lookup_join(
        prefixes.select("conv_id", "block").distinct(),
        find_maximal_conversations(prefixes),
        ["conv_id"],
        "inner",
    )

    turn = struct("turn", "role", F.hex("digest").alias("digest"), "text")
    parts = cleaned.groupBy("conv_id", "block").agg(
        sort_array(collect_set(turn)).alias("turns")
    )
    rendered, spans = _render_turns(col("turns"), template)
    return parts.join(kept, ["conv_id", "block"]).select(
        "conv_id",
        col("block").alias("part"),
        size("turns").alias("n_turns"),
        rendered.alias("text"),
        spans.alias("trained_spans"),
        "copies",
    )
