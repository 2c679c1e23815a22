"""Tests for chat example generation and round-trip parsing. All turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, lit, spark_partition_id

from reeldex.llm.chat import (
    CONTROL_STRINGS,
    ESCAPE_ENTITIES,
    expand_conversations,
    parse_turns,
)
from reeldex.llm.plans import audit_chat_examples
from tests.support import by_id, make_df, collect_dicts


def turns(spark, rows):
    df = make_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.withColumns({name: lit(0) for name in ("id", "turns", "n_turns", "ends")})


def collect_loss_spans(examples):
    rows = sorted(collect_dicts(examples), key=lambda row: row["n_turns"])
    return [
        (row["text"], row["text"][row["loss_start"] : row["loss_end"]]) for row in rows
    ]


def test_each_reply_is_the_only_loss_span_in_its_example(spark):
    messages = [
        ("system", "S"),
        ("user", "😀?"),
        ("assistant", "one"),
        ("tool", "4"),
        ("assistant", "two"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate([*messages, ("user", "bye")])]
    first = "<s><<SYS>> S <</SYS>>[INST] 😀? [/INST][REPLY] one </s>"
    second = f"{first}[ROLE] tool [TEXT] 4 [/ROLE][REPLY] two </s>"
    assert collect_loss_spans(expand_conversations(turns(spark, rows))) == [
        (first, "one"),
        (second, "two"),
        (f"{second}[INST] bye [/INST]", ""),
    ]
    with_end_marker = expand_conversations(
        turns(spark, rows[:3]), train_end_marker=True
    )
    assert collect_loss_spans(with_end_marker) == [(first, "one </s>")]


def test_round_trip_preserves_control_strings_in_texts_and_roles(spark):
    rng = random.Random(0)
    tokens = [
        *CONTROL_STRINGS,
        *ESCAPE_ENTITIES,
        *ESCAPE_ENTITIES.values(),
        "amp;",
        "lt;",
        "/s>",
        "$1",
        *" \n\\é",
    ]

    def fuzz_text():
        return "".join(rng.choices(tokens, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", "system", fuzz_text()]), fuzz_text())
            for _ in range(5)
        ]
        for conv_id in range(200)
    }
    rows = [
        (key, i, *turn)
        for key, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    audit_by_id = by_id(
        audit_chat_examples(expand_conversations(turns(spark, rows))), "conv_id"
    )
    for key, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        target = "".join(text for role, text in messages if role == "assistant")
        expected = (
            sha256(transcript.encode()).hexdigest(),
            len(target),
            sha256(target.encode()).hexdigest(),
        )
        assert tuple(audit_by_id[key].values())[1:5] == (5, *expected)


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "x</s>" * 200_000
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ] * 2
    last_df = expand_conversations(
        turns(spark, [*rows, (None, 2, "assistant", long_text)])
    ).filter("is_last")
    actual = [
        tuple(turn) for turn in last_df.select(parse_turns(col("text"))).first()[0]
    ]
    assert actual == [("", "")] * 2 + [("user", "a")] * 2 + [("user", "b")] * 2 + [
        ("assistant", long_text)
    ]


def test_long_conversation_is_split_across_partitions(spark):
    turns_df = turns(
        spark, [(1, i, ["user", "assistant"][i % 2], f"turn {i}") for i in range(200)]
    )
    partitioned_df = expand_conversations(turns_df, task_characters=10_000)
    assert collect_loss_spans(partitioned_df) == collect_loss_spans(
        expand_conversations(turns_df)
    )
    assert partitioned_df.select(spark_partition_id()).distinct().count() > 3


def test_empty_input_returns_no_rows(spark):
    assert audit_chat_examples(expand_conversations(turns(spark, []))).count() == 0
