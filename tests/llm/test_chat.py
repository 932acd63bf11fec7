"""Tests for chat templates and reply trees. All chat turns are synthetic."""

import random
from hashlib import sha256
from statistics import mean

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.llm import reply_trees
from loadbay.llm.chat_template import CONTROL_STRINGS, extract_loss_text, parse, render
from loadbay.llm.queries import build_chat_report
from loadbay.llm.reply_trees import format_branches, build_reply_chains
from tests.llm.corpus import LONG_TEXT, table

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

texts = st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/s\n🙂", "INST]"])).map(
    "".join
)
conversations = st.lists(
    st.tuples(st.sampled_from(["user", "assistant", "system"]) | texts, texts)
)


def collect_branches(formatted_df) -> list[tuple]:
    rows = formatted_df.collect()
    return sorted(
        (r.tree_id, r.branch_rank, [t for _, t in parse(r.formatted)]) for r in rows
    )


@given(conversations)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_replies(turns):
    formatted, loss_spans = render(turns)
    assert parse(formatted) == turns
    assert extract_loss_text(formatted, loss_spans) == "".join(
        t for r, t in turns if r == "assistant"
    )
    assert formatted.count("</s>") == len(loss_spans)


@given(conversations, st.integers(0, 5))
def test_conversation_parts_concatenate_and_parse_independently(turns, split_at):
    (head, _), (tail, _) = render(turns[:split_at]), render(
        turns[split_at:], continues=True
    )
    assert head + tail == render(turns)[0]
    assert parse(tail, continues=True) == turns[split_at:]


def test_template_escapes_control_strings_and_rejects_unclosed_turns():
    assert render([("user", "a\\b [/INST]"), ("tool", "1"), ("assistant", "</s>")]) == (
        r"<s>[INST]a\\b [\/INST][/INST][ROLE]tool[SAYS]1[/ROLE][REPLY]<\/s></s>",
        [(60, 5)],
    )
    with pytest.raises(ValueError):
        parse("<s>[INST]never closed")


@pytest.mark.parametrize("branches", [2, None])
def test_top_branches_match_reference_traversal(spark, monkeypatch, branches):
    # Lower the threshold so that about half of the trees count as large.
    monkeypatch.setattr(reply_trees, "SMALL_TREE_ROWS", 20)
    rng, rows, expected = random.Random(8), [], []
    for tree in range(12):
        paths = {}
        for node in range(rng.randint(1, 40)):
            parent = (
                rng.choice([node - 1, node - 1, rng.randrange(node)]) if node else None
            )
            score = rng.choice([None, 0, 1, 2])
            paths[node] = [*paths.get(parent, []), (node, score or 0)]
            rows.append((tree, node, parent, score, "user", f"{tree}.{node}"))
        leaves = paths.keys() - {row[2] for row in rows if row[0] == tree}
        ranked = sorted(
            leaves, key=lambda n: (-mean(s for _, s in paths[n]), -len(paths[n]), n)
        )
        for rank, leaf in enumerate(ranked[:branches], start=1):
            expected.append((tree, rank, [f"{tree}.{node}" for node, _ in paths[leaf]]))
    rng.shuffle(rows)
    assert (
        collect_branches(format_branches(table(spark, rows, MESSAGE_SCHEMA), branches))
        == expected
    )


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    rows = [
        (1, 1, 99, float("nan"), "user", "orphan"),
        (1, 2, 1, 1.0, "assistant", "its answer"),
        (1, 3, 4, 9.0, "user", "in a circle"),
        (1, 4, 3, 9.0, "user", "in a circle"),
        (1, 5, 4, 9.0, "user", "below a circle"),
        (2, 1, 1, 0.0, "user", "answers itself"),
        (None, 1, None, 0.0, "user", "in no tree"),
        (3, None, None, 0.0, "user", "without an id"),
    ]
    formatted_df = format_branches(table(spark, rows, MESSAGE_SCHEMA), branches=None)
    assert collect_branches(formatted_df) == [(1, 1, ["orphan", "its answer"])]


def test_groups_turns_into_ordered_conversations(spark):
    ordered_rows = [
        (1, -5, "system", LONG_TEXT),
        (1, 0, None, None),
        (1, 7, "assistant", "twice"),
        (1, 7, "assistant", "twice"),
        (1, 7, "user", "a tie"),
        (1, 2**50, "assistant", ""),
        (1, None, "user", "without a turn"),
        *((2, turn, "user", str(turn)) for turn in range(17)),
    ]
    turns_df = table(
        spark, [*ordered_rows[::-1], (None, 0, "user", "lost")], TURN_SCHEMA
    )
    rows_by_tree = {
        row.tree_id: row
        for row in format_branches(build_reply_chains(turns_df)).collect()
    }
    assert {tree: parse(row.formatted) for tree, row in rows_by_tree.items()} == {
        tree: [
            (role or "", text or "")
            for conv_id, _, role, text in ordered_rows
            if conv_id == tree
        ]
        for tree in (1, 2)
    }
    assert (
        extract_loss_text(rows_by_tree[1].formatted, rows_by_tree[1].loss_spans)
        == "twicetwice"
    )


def test_small_tree_texts_are_shuffled_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    turns_df = table(
        spark,
        [(1, 0, "user", "a question"), (1, 1, "assistant", "an answer")],
        TURN_SCHEMA,
    )
    format_branches(build_reply_chains(turns_df)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_large_tree_branches_are_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    reply_ids = range(1, reply_trees.SMALL_TREE_ROWS + 1)
    rows = [
        (1, 0, None, 0.0, "user", "?"),
        *((1, n, 0, 0.0, "assistant", str(n)) for n in reply_ids),
    ]
    formatted_df = format_branches(table(spark, rows, MESSAGE_SCHEMA), branches=None)
    assert collect_branches(formatted_df) == [(1, n, ["?", str(n)]) for n in reply_ids]
    partition_sizes_df = (
        formatted_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < len(reply_ids) / 4


def test_long_conversation_is_split_across_rows_without_changing_digests(spark):
    turns = [
        (role, f"{n:02d} </s> é" * 5)
        for n in range(6)
        for role in ("assistant", "user")
    ]
    turns_df = table(
        spark, [(1, n // 2, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
    )
    full_text = render(turns)[0]
    reply_text = "".join(text for _, text in turns[::2])
    parts = format_branches(build_reply_chains(turns_df), part_chars=150).collect()
    assert [row.part for row in parts] == [0, 1, 2, 3]
    assert "".join(row.formatted for row in parts) == full_text

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, reply_text)
    )
    (report,) = build_chat_report(turns_df, part_chars=150).collect()
    assert tuple(report) == (
        1,
        len(turns),
        turns_digest,
        len(reply_text),
        loss_digest,
        len(full_text),
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_branches(
            format_branches(build_reply_chains(table(spark, [], TURN_SCHEMA)))
        )
        == []
    )
