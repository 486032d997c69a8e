"""Test conversation reconstruction from quoted replies. All messages are synthetic."""

import random
import textwrap

from talante.cluster import create_small_df
from talante.llm import quotations
from tests.comparing import assert_rows, assert_scalable_plan
from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)

MESSAGES_SCHEMA = "message_id bigint, sent bigint, role string, text string"
QUESTION = "How do I descale the kettle? It has turned quite white inside."
ANSWER = "Boil some vinegar in it and rinse twice."


def quote_text(text, width=1000):
    lines = [part for line in text.split("\n") for part in textwrap.wrap(line, width)]
    return "\n".join(f"> {line}" for line in lines)


def test_rebuilds_thread_with_partial_quotes_branches_and_missing_message(spark):
    rows = [
        (1, None, "user", QUESTION),
        (
            2,
            20,
            "assistant",
            f"Ana wrote:\r\n{quote_text(QUESTION.upper(), 25)}\r\n\r\n{ANSWER}",
        ),
        (3, 30, "user", f"Thanks!\n\n> {ANSWER}\n>> {QUESTION}"),
        (4, 40, None, "> It has turned quite white inside\nMine too, 3 > 2."),
        (
            5,
            50,
            "user",
            "> What a lost message once said.\n> > Mine too, 3 > 2.\nIndeed.",
        ),
        (6, 5, "user", f"> {ANSWER}\nSent before the answer."),
    ]
    turns = quotations.build_conversations(
        create_small_df(spark, rows, MESSAGES_SCHEMA)
    )
    assert_scalable_plan(turns)
    assert_rows(
        turns,
        [
            (1, 0, 1, None, None, "user", QUESTION),
            (1, 1, 2, 1, 1, "assistant", ANSWER),
            (1, 2, 3, 2, 1, "user", "Thanks!"),
            (4, 0, 4, 1, 1, None, "Mine too, 3 > 2."),
            (4, 1, 5, 4, 2, "user", "Indeed."),
            (6, 0, 6, None, None, "user", "Sent before the answer."),
        ],
    )
    parts = sorted(quotations.format_transcripts(turns, max_turns=2).collect())
    expected = [(1, 0, None, [1, 2]), (1, 1, 2, [3]), (4, 0, 1, [4, 5])]
    assert [part[:4] for part in parts[:3]] == expected
    assert parts[0].text == (
        f"<|im_start|>user\n{QUESTION}<|im_end|>\n<|im_start|>assistant\n{ANSWER}<|im_end|>\n"
    )


def test_interleaved_conversations_with_shared_signature_round_trip(spark, as_if_large):
    rng = random.Random(1)
    thread_ids = [0] * 20 + [
        thread_id for thread_id in range(1, 30) for _ in range(thread_id % 4)
    ]
    rng.shuffle(thread_ids)
    rows, expected, history_by_thread = [], [], {}
    for message_id, thread_id in enumerate(thread_ids):
        body = f"{generate_text(rng, 15)}. {generate_text(rng, 8)}.\nSent from my trusty old telephone."
        history = history_by_thread.setdefault(thread_id, [])
        text = f"{quote_text(history[-1][1], 40)}\n{body}" if history else body
        history.append((message_id, body))
        rows.append((message_id, message_id // 3, "user", text))
        expected.append((history[0][0], len(history) - 1, body))
    actual = collect_sorted_by_id(
        quotations.build_conversations(create_small_df(spark, rows, MESSAGES_SCHEMA)),
        "message_id",
    )
    assert [(row.conversation_id, row.turn, row.text) for row in actual] == expected


def test_handles_edge_case_messages(spark):
    long_text = "\n".join(
        f"line number {i} of a very long message" for i in range(5000)
    )
    rows = [
        (1, 1, "a", None),
        (2, 1, "a", "hi"),
        (2, 1, "a", "hi"),
        (2, 9, "a", "edited"),
    ]
    rows += [(None, 5, "a", "> hi\nx")] * 2 + [
        (3, 1, "a", "> hi"),
        (4, 1, "a", "> self\nself"),
    ]
    rows += [
        (5, 2, "a", long_text),
        (6, 3, "a", quote_text(long_text)),
        (7, 4, "a", ">" * 50_000),
    ]
    messages = with_conflicting_columns(
        create_small_df(spark, rows, MESSAGES_SCHEMA), "turn", "parent_id", "hash"
    )
    turns = quotations.build_conversations(messages)
    expected = [
        (1, 1, ""),
        (2, 2, "hi"),
        (2, 3, ""),
        (4, 4, "self"),
        (5, 5, long_text),
        (5, 6, ""),
    ]
    expected += [(7, 7, ""), (None, None, "x"), (None, None, "x")]
    assert_rows(turns.select("conversation_id", "message_id", "text"), expected)
    assert quotations.format_transcripts(turns).count() == 7


def test_handles_empty_input(spark):
    turns = quotations.build_conversations(create_small_df(spark, [], MESSAGES_SCHEMA))
    assert quotations.format_transcripts(turns).collect() == []
