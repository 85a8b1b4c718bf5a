"""Deduplicate logged conversation snapshots and render them for training.

Chat services log the full history with every request, so a conversation appears once per reply.
A rolling hash over the turns identifies every prefix. An anti-join of full conversations against
proper prefixes keeps the maximal ones. Among exact duplicates, the smallest id is kept.

Deduplication shuffles only hashes, and both sides of the join are pre-aggregated, so a common
prefix becomes a single row. Very long conversations are hashed in slices and rendered in parts.

Turns are read from ``conv_id, turn, role, text``; other columns are ignored. Turn numbers are used
only for ordering: nulls sort first, and ties are broken by content hash. Duplicate rows count
once. A null role becomes ``unknown``, a null text becomes an empty string, and rows with a null
``conv_id`` form one conversation. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.llm.arrays import running
from tidyvault.operators.joins import lookup_join
from tidyvault.operators.ordered import Measure, row_count, add_running_measures
from tidyvault.sources.scratch import materialize

MAX_TURNS_PER_PART = 1024

# Two 64-bit hashes make accidental collisions negligible, even across trillions of prefixes.
_HASH_COLUMNS = ("hash_a", "hash_b")
_CONTENT_KEY = ["n_turns", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text, and the roles a model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Return ``conv_id, part, n_turns, n_copies, text, loss_spans`` for maximal conversations.

    Each conversation produces one row (part 0) unless it exceeds ``part_turns``, in which case its
    parts concatenate to the full text. ``n_copies`` is the number of identical conversations.
    ``loss_spans`` cover the text and end delimiter of the trained roles, as 0-based code point
    offsets with exclusive ends. Texts are not escaped, so use these spans rather than the
    delimiters to attribute text to a role.
    """
    hashed_df = _hash_turns(turns)
    deduped_df = materialize(
        hashed_df.select("conversation", "turn", *_HASH_COLUMNS).distinct()
    )
    indexed_df = materialize(
        add_running_measures(
            deduped_df,
            ["conversation"],
            ["turn", *_HASH_COLUMNS],
            before={"place": row_count()},
        )
    )
    last_part = F.floor((F.col("n_turns") - 1) / part_turns)
    maximal_df = _find_maximal_conversations(indexed_df).select(
        "conversation",
        "n_copies",
        F.explode(F.sequence(F.lit(0), last_part)).alias("part"),
    )
    parts = _split_into_parts(hashed_df, indexed_df, part_turns).join(
        maximal_df, ["conversation", "part"]
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        F.size("messages").cast("long").alias("n_turns"),
        "n_copies",
        *_render_messages(F.col("messages"), template),
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Add content hashes to each turn. ``conversation`` is a struct so that joins are null-safe."""
    return turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns(
        {name: F.xxhash64(F.lit(name), "role", "text") for name in _HASH_COLUMNS}
    )


def _find_maximal_conversations(indexed_df: DataFrame) -> DataFrame:
    """Deduplicate conversations by content and drop those that are a proper prefix of another.

    A prefix hash is the XOR of its turn hashes, each salted with its position. It takes one XOR per
    turn to update, and slices of a conversation can be hashed independently and then combined.
    """
    salted = {name: F.xxhash64("place", name) for name in _HASH_COLUMNS}
    measures = {
        f"prefix_{name}": Measure(salted[name], F.bit_xor, _null_safe_xor)
        for name in _HASH_COLUMNS
    }
    prefixes = add_running_measures(
        indexed_df, ["conversation"], ["place"], before=measures
    ).select("place", *measures)
    return (
        indexed_df.groupBy("conversation")
        .agg(
            F.count("*").alias("n_turns"),
            *[F.bit_xor(salted[c]).alias(c) for c in _HASH_COLUMNS],
        )
        .groupBy(*_CONTENT_KEY)
        .agg(
            F.min("conversation").alias("conversation"), F.count("*").alias("n_copies")
        )
        .join(prefixes.toDF(*_CONTENT_KEY).distinct(), _CONTENT_KEY, "left_anti")
    )


def _null_safe_xor(near: Column, far: Column) -> Column:
    return F.zeroifnull(near).bitwiseXOR(F.zeroifnull(far))


def _split_into_parts(
    hashed_df: DataFrame, indexed_df: DataFrame, part_turns: int
) -> DataFrame:
    """Group turns into ``conversation, part, messages``. Only turns after part 0 need a lookup."""
    turn_key = F.struct("conversation", "turn", *_HASH_COLUMNS).alias("turn_key")
    part_lookup = indexed_df.filter(F.col("place") >= part_turns).select(
        turn_key, F.floor(F.col("place") / part_turns).alias("part")
    )
    messages = F.sort_array(
        F.collect_set(F.struct("turn", *_HASH_COLUMNS, "role", "text"))
    )
    return (
        lookup_join(
            hashed_df.select("*", turn_key), part_lookup, ["turn_key"], _HASH_COLUMNS
        )
        .groupBy("conversation", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(messages.alias("messages"))
    )


def _render_messages(messages: Column, template: ChatTemplate) -> list[Column]:
    def render_body(message: Column) -> Column:
        return F.concat(message["text"], F.lit(template.after_text))

    def render_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.before_role), message["role"], F.lit(template.after_role)
        )
        return F.concat(header, render_body(message))

    def get_loss_span(message: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.length(render_body(message))).alias("start"), end.alias("end")
        )
        return F.when(message["role"].isin(*template.trained_roles), span)

    end_offsets = running(
        F.transform(messages, lambda message: F.length(render_message(message)))
    )
    return [
        F.array_join(F.transform(messages, render_message), "").alias("text"),
        F.array_compact(F.zip_with(messages, end_offsets, get_loss_span)).alias(
            "loss_spans"
        ),
    ]
