"""Tests for conversation formatting and deduplication. All chat turns here are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa

from tests.llm import corpus
from tidyvault.llm.chat import ChatTemplate, format_conversations
from tidyvault.llm.queries import rendered_chats

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def render_brute_force(rows):
    """Deduplicate conversations by pairwise comparison and return ``{id: (text, n_copies)}``."""
    turns_by_id = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_id[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    deduplicated = {}
    for conv_id, turns in turns_by_id.items():
        prefix_matches = [
            other for other in turns_by_id if turns_by_id[other][: len(turns)] == turns
        ]
        if conv_id == min(prefix_matches) and all(
            turns_by_id[other] == turns for other in prefix_matches
        ):
            deduplicated[conv_id] = ("".join(turns), len(prefix_matches))
    return deduplicated


def concat_parts(parts):
    conversations = {}
    for row in sorted(parts, key=lambda row: row.part):
        conversations[row.conv_id] = (
            conversations.get(row.conv_id, [""])[0] + row.text,
            row.n_copies,
        )
    return conversations


def test_matches_brute_force_on_sample_data(spark, sample_data):
    rows = [
        tuple(turn.values()) for turn in corpus.stored(sample_data, "conversations")
    ]
    result = rendered_chats(spark, sample_data)
    assert concat_parts(result.collect()) == render_brute_force(rows)
    corpus.assert_no_python_udfs(result)


def test_matches_brute_force_on_prefixes_branches_duplicates_and_long_conversations(
    spark,
):
    rng, rows = random.Random(1), []
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(99), rng.randint(1, 5)))
        rows += [
            (conv_id, n, *map(rng.choice, (["user", "tool"], "ab")))
            for n in turn_numbers
        ]
    for conv_id, n_turns in ((300, 699), (301, 700)):
        rows += [(conv_id, n, "assistant", str(n % 7)) for n in range(n_turns)]
    rows += rng.sample(rows, 200)

    result = format_conversations(
        corpus.create_df(spark, rows, TURNS_SCHEMA), part_turns=64
    ).collect()
    assert concat_parts(result) == render_brute_force(rows)
    assert (
        sorted(row.n_turns for row in result if row.conv_id == 301) == [60] + [64] * 10
    )


def test_handles_nulls_and_tied_turns_and_computes_loss_spans(spark):
    rows = [(1, 0, "user", "hé 😀"), (1, 1, "bot", "x" * 50_000), (1, None, None, "?")]
    rows += [(1, 2, "bot", None), (None, 0, "user", "whose?")]
    rows += [
        (2, 5, "user", "a"),
        (2, 5, "user", "b"),
        (3, 1, "user", "b"),
        (3, 1, "user", "a"),
    ]
    template = ChatTemplate("[", "] ", "\n", ["bot"])
    result = corpus.collect_by_id(
        format_conversations(corpus.create_df(spark, rows, TURNS_SCHEMA), template)
    )

    assert set(result) == {1, 2, None} and (result[2].n_turns, result[2].n_copies) == (
        2,
        2,
    )
    text = result[1].text
    assert text == f"[unknown] ?\n[user] hé 😀\n[bot] {'x' * 50_000}\n[bot] \n"
    assert [text[start:end] for start, end in result[1].loss_spans] == [
        "x" * 50_000 + "\n",
        "\n",
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(corpus.create_df(spark, [], TURNS_SCHEMA)).isEmpty()
