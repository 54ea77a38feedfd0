"""PII detection that supplements high-confidence pattern matches with a character-level tagger.

The tagger is trained on a bounded sample of labelled spans. Its weights, only a few kilobytes, are shipped to every
task, which scans every character of its documents. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm import char_tagger
from tillgate.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, find_runs
from tillgate.llm.char_tagger import Tagger, encode_symbols
from tillgate.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tillgate.llm.texts import (
    decode_texts,
    select_keyed_texts,
    iter_text_blocks,
    text_or_empty,
)
from tillgate.operators.sampling import bounded_sample

PII_KINDS = (*PATTERN_KINDS, "national_id")
# A PII value has at least seven characters and a digit or a possibly obfuscated at sign. Other tagged runs are noise.
_CANDIDATE_PATTERN = re.compile(r"(?is)(?=.{7}).*(?:[0-9@]|[\[(]at[\])]|\bdot\b)")

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "learned": pa.bool_()}
)
_RESULT_SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long, learned: boolean>>"


def train_tagger(
    labelled: DataFrame, *, max_examples: int = 8000, steps: int = 500
) -> Tagger:
    """Train a tagger on at most ``max_examples`` rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Spans with nulls or a kind outside :data:`PII_KINDS` count as plain text. With no spans, the tagger detects nothing.
    """
    examples = labelled.select(text_or_empty(F.col("text")).alias("text"), "spans")
    rows = bounded_sample(examples, max_examples).collect()
    # Pad some examples to match the padding that follows a short document.
    symbols, lengths = encode_symbols(
        [row.text + "\n" * (1 if index % 16 else 100) for index, row in enumerate(rows)]
    )
    tags = np.zeros(len(symbols), np.uint8)
    for offset, row in zip(lengths_to_offsets(lengths), rows, strict=False):
        for span in row.spans or ():
            if span and span.kind in PII_KINDS and None not in span:
                tags[offset : offset + len(row.text)][span.start : span.end] = (
                    PII_KINDS.index(span.kind) + 1
                )
    return char_tagger.train(symbols, tags, len(PII_KINDS) + 1, steps=steps)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, ``text`` and PII ``spans`` (``kind``, ``start``, ``end``, ``learned``) for each input row.

    Offsets are in code points, with exclusive ends. Spans are sorted by start, then in :data:`PII_KINDS` order. All
    :func:`find_pattern_spans` matches are included. Tagger spans that overlap none of them are added as ``learned``.

    Null text is treated as empty and has no spans. Ids may be null or duplicated, duplicate rows produce duplicate
    results, other columns are ignored, and empty input returns no rows.
    """

    def add_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 1 << 20):
            spans = pa.array(
                _detect_spans(decode_texts(block.column("text")), tagger),
                pa.list_(_SPAN_TYPE),
            )
            yield block.append_column("spans", spans)

    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(add_spans, _RESULT_SCHEMA)
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first one's placeholder. Null text is treated as empty, and null ``spans`` mask nothing.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, decode_texts(texts), span_lists.to_pylist()), pa.string()
        )

    return mask(text_or_empty(text), spans)


def _mask_spans(text: str, spans: list[dict] | None) -> str:
    parts, position = [], 0
    for span in spans or ():
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]


def _detect_spans(texts: list[str], tagger: Tagger) -> list[list[tuple]]:
    symbols, lengths = encode_symbols(texts)
    offsets = lengths_to_offsets(lengths)
    doc_indices = lengths_to_segment_ids(lengths)
    tags = tagger.tag(symbols, lengths)

    spans_by_doc = [[] for _ in texts]
    is_pattern_match = np.zeros(len(tags), bool)
    for spans, text, offset in zip(spans_by_doc, texts, offsets, strict=False):
        for span in find_pattern_spans(text):
            spans.append((*span, False))
            is_pattern_match[offset + span.start : offset + span.end] = True

    starts, sizes = find_runs(tags, doc_indices)
    for start, size in zip(
        starts[tags[starts] > 0], sizes[tags[starts] > 0], strict=True
    ):
        doc_index = doc_indices[start]
        span_start = start - offsets[doc_indices[start]]
        if (
            _CANDIDATE_PATTERN.match(texts[doc_index][span_start : span_start + size])
            and not is_pattern_match[start : start + size].any()
        ):
            spans_by_doc[doc_index].append(
                (PII_KINDS[tags[start] - 1], span_start, span_start + size, True)
            )
    return [
        sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
        for spans in spans_by_doc
    ]
