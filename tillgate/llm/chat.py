r"""Conversion of conversations into training examples, one per assistant turn.

The chat template wraps each turn in markers::

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi.</s>[ROLE]tool[TEXT]42[/ROLE]

A marker inside a text is escaped with a backslash after its first character, as in ``[\INST]``; an already escaped
marker gets one more. This prevents text from injecting a turn, and :func:`unescape` restores the original exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm.texts import get_shuffle_partitions, text_or_empty

_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Any other role uses these generic markers and is written out by name.
_ROLE = "[ROLE]"
_ROLE_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"
_REPLY, _REPLY_END = _ROLE_MARKERS["assistant"]
CONTROL_STRINGS = (
    _BOS_TOKEN,
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    _ROLE,
    _ROLE_TEXT,
    _ROLE_END,
)

# Long conversations are split into chunks of this many turns, so their examples are generated by multiple tasks.
_TURNS_PER_TASK = 32


def expand_conversations(
    turns: DataFrame, *, keep_unanswered: bool = False
) -> DataFrame:
    """Expand conversations into one training example per assistant turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The output has ``conv_id``, ``n_turns``, ``text``,
    ``loss_start``, ``loss_end``, ``is_last`` and ``is_long``. Each example contains the first ``n_turns`` turns, ending
    with its reply. The loss mask covers only that reply's text: zero-based code points ``[loss_start, loss_end)``.
    With ``keep_unanswered``, a conversation that does not end in a reply produces an extra example with an empty loss
    mask, so that the ``is_last`` example always contains the whole conversation. ``is_long`` flags conversations that
    are split across tasks; the others can be grouped by ``conv_id`` without a shuffle.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty
    input returns no rows. Nothing is truncated, so each conversation must fit in a single string.
    """
    role = text_or_empty(F.col("role"))
    text = text_or_empty(F.col("text"))
    sortable_turn = F.struct(
        F.col("turn").isNull(), "turn", role.alias("role"), text.alias("text")
    )
    conversations = (
        turns.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(
            F.collect_list(sortable_turn).alias("turns"),
            F.count("*").cast("int").alias("total"),
        )
    )

    def build_chunks(is_long: bool) -> DataFrame:
        rendered = F.transform(
            F.sort_array("turns"), lambda turn: _render_turn(turn["role"], turn["text"])
        )
        return (
            conversations.filter((F.col("total") > _TURNS_PER_TASK) == is_long)
            .withColumns({"turns": rendered, "is_long": F.lit(is_long)})
            .withColumn(
                "first",
                F.explode(F.sequence(F.lit(1), "total", F.lit(_TURNS_PER_TASK))),
            )
            .withColumn(
                "turns", F.slice("turns", 1, F.col("first") + _TURNS_PER_TASK - 1)
            )
        )

    current_turn = F.element_at("turns", F.col("n_turns"))
    is_last = F.col("n_turns") == F.col("total")
    is_reply = current_turn.startswith(_REPLY)
    text_length = F.length("text")
    return (
        build_chunks(is_long=False)
        .union(
            build_chunks(is_long=True).repartition(
                get_shuffle_partitions(turns), "conv_id", "first"
            )
        )
        .withColumn("n_turns", F.explode(F.sequence("first", F.size("turns"))))
        .filter(is_reply | (is_last & F.lit(keep_unanswered)))
        .withColumn(
            "text",
            F.concat_ws("", F.lit(_BOS_TOKEN), F.slice("turns", 1, F.col("n_turns"))),
        )
        .select(
            "conv_id",
            "n_turns",
            "text",
            F.when(is_reply, text_length - F.length(current_turn) + len(_REPLY))
            .otherwise(text_length)
            .alias("loss_start"),
            F.when(is_reply, text_length - len(_REPLY_END))
            .otherwise(text_length)
            .alias("loss_end"),
            is_last.alias("is_last"),
            "is_long",
        )
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.col("text").substr(
            F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def parse_turns(example: Column) -> Column:
    """Parse an example's text into an array of turns, each with its unescaped ``role`` and ``text``."""
    end_pattern = "|".join(
        re.escape(end)
        for end in (*(end for _, end in _ROLE_MARKERS.values()), _ROLE_END)
    )

    def strip_prefix(segment: Column, marker: str) -> Column:
        return F.substr(segment, F.lit(len(marker) + 1))

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def parse_turn(segment: Column) -> Column:
        known_role_cases = (
            F.when(
                segment.startswith(start),
                build_turn(F.lit(role), strip_prefix(segment, start)),
            )
            for role, (start, _) in _ROLE_MARKERS.items()
        )
        return F.coalesce(
            *known_role_cases,
            build_turn(
                *(
                    F.substring_index(strip_prefix(segment, _ROLE), _ROLE_TEXT, side)
                    for side in (1, -1)
                )
            ),
        )

    return F.transform(
        F.array_remove(F.split(strip_prefix(example, _BOS_TOKEN), end_pattern), ""),
        parse_turn,
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _marker_prefix_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _marker_prefix_pattern(r"\\"), "$1")


def _marker_prefix_pattern(suffix: str) -> str:
    """Build a regex that matches the first character of a possibly escaped marker, followed by ``suffix``."""
    marker_tails = "|".join(re.escape(marker[1:]) for marker in CONTROL_STRINGS)
    return rf"([<\[]){suffix}(?=\\*+(?:{marker_tails}))"


def _render_turn(role: Column, text: Column) -> Column:
    def get_marker(index: int, default: Column) -> Column:
        return F.coalesce(
            *(
                F.when(role == name, pair[index])
                for name, pair in _ROLE_MARKERS.items()
            ),
            default,
        )

    start_marker = get_marker(
        0, F.concat(F.lit(_ROLE), escape(role), F.lit(_ROLE_TEXT))
    )
    return F.concat(start_marker, escape(text), get_marker(1, F.lit(_ROLE_END)))
