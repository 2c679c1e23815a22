"""Build chat training examples: one per assistant turn, with all preceding turns as context.

A transcript starts with ``<s>`` and wraps each turn in its role markers::

    <s><<SYS>> Be brief. <</SYS>>[INST] Hello [/INST][REPLY] Hi </s>[ROLE] tool [TEXT] 42 [/ROLE]

Within a turn's text, the first character of every control string is escaped as an entity, so the text
cannot close its turn or inject another. Text without control strings or escape entities is unchanged.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    least,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from reeldex.llm.corpus import text_or_empty
from reeldex.workspace import repartition_across_cores

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"
ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}

_OPENING_MARKERS = [*(opener for opener, _ in ROLE_MARKERS.values()), OTHER_ROLE]
_CLOSING_MARKERS = [*(closer for _, closer in ROLE_MARKERS.values()), OTHER_END]
CONTROL_STRINGS = [BOS_TOKEN, OTHER_TEXT, *_OPENING_MARKERS, *_CLOSING_MARKERS]


def expand_conversations(
    turns: DataFrame,
    *,
    train_end_marker: bool = False,
    task_characters: int = 16_000_000,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per assistant turn with the id, ``n_turns``, ``is_last``, ``text`` and the loss mask.

    ``text`` is the transcript of the first ``n_turns`` turns. The loss mask covers only the final reply:
    the zero-based code point range ``[loss_start, loss_end)``, including the end marker if
    ``train_end_marker`` is set. A conversation that does not end with an assistant turn gets a final
    example with an empty mask, so no turn is dropped.

    The last example contains the whole conversation, which must therefore fit in a single row. Output
    size is quadratic in conversation length; above ``task_characters`` it is split across several tasks.

    A null text or role is treated as empty, and rows with a null id form one conversation. Turns are
    ordered by turn number (nulls first), then by role and text; duplicate rows become repeated turns.
    Other columns are ignored. Empty input produces an empty result.
    """
    role = text_or_empty(col(role_col))
    text = text_or_empty(col(text_col))
    turn = struct(col(turn_col).alias("number"), role.alias("role"), text.alias("text"))
    sorted_turns = sort_array(collect_list(turn)).alias("turns")
    grouped = turns.groupBy(col(id_col).alias("id")).agg(sorted_turns)
    example_ends = transform(
        "turns",
        lambda x, i: when((x["role"] == ASSISTANT) | (i + 1 == size("turns")), i + 1),
    )
    conversations = grouped.select(
        "id",
        transform("turns", _render_turn).alias("rendered"),
        array_compact(example_ends).alias("ends"),
    )

    examples = _repartition_long_conversations(conversations, task_characters).select(
        "*", explode("ends").alias("n_turns")
    )
    transcript = concat(
        lit(BOS_TOKEN), array_join(F.slice("rendered", 1, col("n_turns")), "")
    )
    last_turn = element_at("rendered", col("n_turns"))
    opener, closer = ROLE_MARKERS[ASSISTANT]
    is_reply = last_turn.startswith(opener)
    length = F.length("text").cast("long")
    masked_suffix_length = 0 if train_end_marker else len(closer) + 1
    return examples.withColumn("text", transcript).select(
        col("id").alias(id_col),
        "n_turns",
        (col("n_turns") == size("rendered")).alias("is_last"),
        "text",
        when(is_reply, length - F.length(last_turn) + len(opener) + 1)
        .otherwise(length)
        .alias("loss_start"),
        when(is_reply, length - masked_suffix_length)
        .otherwise(length)
        .alias("loss_end"),
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into an array of structs with each turn's ``role`` and unescaped ``text``."""
    closer_pattern = "|".join(map(re.escape, _CLOSING_MARKERS))
    parts = split(substr(transcript, lit(len(BOS_TOKEN) + 1)), f" (?:{closer_pattern})")
    return transform(array_remove(parts, ""), _parse_turn)


def escape(text: Column) -> Column:
    """Escape all control strings in the text. Use ``unescape`` to recover the original."""
    for character, entity in ESCAPE_ENTITIES.items():
        reserved = [
            string
            for string in (*CONTROL_STRINGS, *ESCAPE_ENTITIES.values())
            if string[0] == character
        ]
        suffix_pattern = "|".join(re.escape(string[1:]) for string in reserved)
        text = regexp_replace(
            text, f"{re.escape(character)}(?={suffix_pattern})", entity
        )
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape`` and return the original text."""
    for character, entity in reversed(ESCAPE_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def _render_turn(turn: Column) -> Column:
    opener = concat_ws(" ", lit(OTHER_ROLE), escape(turn["role"]), lit(OTHER_TEXT))
    closer = lit(OTHER_END)
    for role, (role_opener, role_closer) in ROLE_MARKERS.items():
        opener = when(turn["role"] == role, role_opener).otherwise(opener)
        closer = when(turn["role"] == role, role_closer).otherwise(closer)
    return concat_ws(" ", opener, escape(turn["text"]), closer)


def _parse_turn(part: Column) -> Column:
    """Extract the role and text from a rendered turn whose closing marker has been stripped."""

    def strip_opener(opener: str) -> Column:
        return substr(part, lit(len(opener) + 2))

    def add_role_case(fallback: Column, role: str) -> Column:
        opener = ROLE_MARKERS[role][0]
        return when(
            part.startswith(opener), array(lit(role), strip_opener(opener))
        ).otherwise(fallback)

    fields = reduce(
        add_role_case,
        ROLE_MARKERS,
        split(strip_opener(OTHER_ROLE), re.escape(f" {OTHER_TEXT} "), 2),
    )
    return struct(
        unescape(get(fields, 0)).alias("role"), unescape(get(fields, 1)).alias("text")
    )


def _repartition_long_conversations(
    conversations: DataFrame, task_characters: int
) -> DataFrame:
    """Split the ``ends`` of very long conversations round-robin across tasks, without shuffling the rest."""
    n_chars = aggregate(
        "rendered", lit(0).cast("long"), lambda acc, turn: acc + F.length(turn)
    )
    n_splits = least(ceil(n_chars * size("ends") / task_characters), size("ends"))
    with_split_counts = conversations.withColumn("shares", n_splits)
    splits = with_split_counts.filter("shares > 1").withColumn(
        "share", explode(sequence(lit(1), "shares"))
    )
    split_ends = F.filter("ends", lambda _, i: i % col("shares") + 1 == col("share"))
    repartitioned = repartition_across_cores(
        splits.withColumns({"ends": split_ends, "lot": F.hash("id", "share")}), "lot"
    )
    return (
        with_split_counts.filter("shares <= 1")
        .select(conversations.columns)
        .union(repartitioned.select(conversations.columns))
    )
