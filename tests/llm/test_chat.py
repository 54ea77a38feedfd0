"""All conversations in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby
from operator import itemgetter

from tests.llm.corpora import load_fixture_rows, with_colliding_columns
from tests.support import assert_rows
from tillgate.llm.chat import CONTROL_STRINGS, expand_conversations
from tillgate.llm.queries import compute_chat_digests
from tillgate.session import create_local_dataframe


def turns(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return with_colliding_columns(
        df, ["turns", "total", "first", "n_turns", "is_last", "is_long"]
    )


def expected_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    normalized_rows = (
        (c, turn is None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    )
    for conv_id, group in groupby(sorted(normalized_rows), itemgetter(0)):
        messages = [row[3:] for row in group]
        replies = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256_hex(transcript), len(replies), sha256_hex(
            replies
        )


def assert_round_trip(spark, rows):
    assert_rows(
        compute_chat_digests(turns(spark, rows)).drop("formatted_chars", "n_examples"),
        expected_digests(rows),
    )


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("system", "S"),
        ("user", "😀"),
        ("assistant", "A</s>"),
        ("tool", "T"),
        ("assistant", "B"),
        ("user", "?"),
    ]
    examples_df = expand_conversations(
        turns(spark, [(1, n, *message) for n, message in enumerate(messages)])
    )
    first, second = examples_df.orderBy("n_turns").collect()
    assert first.text == r"<s>[SYS]S[/SYS][INST]😀[/INST][REPLY]A<\/s></s>"
    assert second.text == first.text + "[ROLE]tool[TEXT]T[/ROLE][REPLY]B</s>"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        r"A<\/s>",
        "B",
    ]


def test_texts_with_control_strings_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *(marker[1:] for marker in CONTROL_STRINGS),
        *"<[\\\\\\]>$\n é😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", "system"]
    assert_round_trip(
        spark,
        [
            (
                n // 5,
                n,
                rng.choice([*roles, make_adversarial_text()]),
                make_adversarial_text(),
            )
            for n in range(3000)
        ],
    )


def test_edge_cases_and_long_conversation_round_trip(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(129)]
    rows += [
        (2, 0, None, None),
        (2, None, "assistant", "last"),
        (2, 1, "assistant", ""),
    ]
    rows += [(2, 1, "assistant", "b")] * 2
    rows += [
        (3, 0, "user", "unanswered"),
        (None, 0, "assistant", "lost"),
        (4, 0, "assistant", "<" + "\\" * 500_000),
    ]
    assert_round_trip(spark, rows)


def test_conversations_near_task_size_boundary_round_trip(spark, many_tasks):
    lengths = (1, 31, 32, 33, 64, 65)
    assert_round_trip(
        spark,
        [
            (length, n, "assistant", f"turn {n}")
            for length in lengths
            for n in range(length)
        ],
    )


def test_regrouping_short_conversations_adds_no_shuffle(spark):
    examples_df = expand_conversations(turns(spark, [(1, 0, "assistant", "A")]))
    sizes_df = examples_df.filter("NOT is_long").groupBy("conv_id").max("loss_end")
    assert (
        sizes_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )


def test_empty_input(spark):
    assert expand_conversations(turns(spark, [])).isEmpty()


def test_fixture_conversations_round_trip(spark):
    assert_round_trip(
        spark,
        load_fixture_rows(
            "conversations", "conv_id", "turn", "role", "text", scale="sf0.01"
        ),
    )
