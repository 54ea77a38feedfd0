"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is a substring of the minimum repeat length. A suffix array of the whole corpus would not fit in one task,
so windows are partitioned into buckets that co-locate identical windows, and each bucket gets its own suffix array:

1. Select an *anchor* (minimizer) for each window: the fixed-length substring with the smallest prefix hash. Identical
   windows have the same anchor and adjacent windows usually share one, so there are few anchors. Windows whose anchor
   occurs only once cannot be duplicates.
2. Extract the remaining windows as text *pieces*. Those sharing an anchor go to the same bucket, keyed by one of the
   anchor's locations (the ``home`` column), which keeps a long duplicated passage contiguous.
3. Compare the bytes of adjacent windows in each bucket's suffix array to find duplicates. Identical pieces are
   indexed once, but their windows are counted once per copy.

An anchor too frequent for one bucket is salted across several. Each of those buckets forwards its distinct windows to
another pass with longer anchors. Hashes are only used for partitioning, so collisions cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    column,
    sliding_uint64,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    find_runs_from_breaks,
    slices_by_weight,
    rebatch_by_key,
    window_starts,
)
from tillgate.llm.suffix_array import build_suffix_arrays
from tillgate.llm.texts import (
    DOCUMENT_KEY,
    select_keyed_texts,
    get_shuffle_partitions,
    iter_text_blocks,
)
from tillgate.operators.frames import union_by_name
from tillgate.operators.joins import skew_join
from tillgate.session import scratch_tables, write_intermediate_table

_WINDOWS_PER_PIECE = 1 << 16
# Anchors share a bucket if their representative locations fall in the same aligned range of this many bytes.
_STRETCH = 1024
# Byte budgets for the buckets a task buffers in memory and for each batch of suffix array construction.
_HELD_BYTES, _SORTED_BYTES = 16 << 20, 1 << 19

_PIECE_KEY = (*DOCUMENT_KEY, "piece")
_LOCATION_KEY = (*DOCUMENT_KEY, "offset")
_ANCHORS_SCHEMA = "doc_id long, text_hash long, piece long, start long, windows long, anchor long, uses long"
_PIECES_SCHEMA = (
    "doc_id long, text_hash long, offset long, home long, parts long, text binary"
)
_FINDINGS_SCHEMA = "doc_id long, text_hash long, offset long, length long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, *, min_length: int = 200, bucket_copies: int = 64
) -> DataFrame:
    """Remove duplicated substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` for each input row.

    A UTF-8 byte is removed if it is part of a ``min_length``-byte substring that also occurs elsewhere, including in
    the same document. All occurrences are removed; they may overlap but never cross documents. ``spans`` lists the
    maximal removed ranges in order, with exclusive ends. The remaining text, ``kept``, is binary because a span
    boundary may split a character.

    Null text is treated as empty, and duplicate rows count as repeats of each other. Ids may be null or duplicated,
    extra columns are ignored, and empty input returns no rows. ``bucket_copies`` is the approximate limit on an
    anchor's occurrences per bucket and does not affect the result.
    """
    if min_length < 1 or bucket_copies < 4:
        raise ValueError(
            "A repeat has at least 1 byte, and a bucket holds at least 4 copies."
        )
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    pieces = _split_into_pieces(texts, min_length)
    repeats = []
    with scratch_tables(docs.sparkSession) as materialize:
        for anchor_length in chain(
            (min_length // 4, min_length * 4 // 5), repeat(min_length)
        ):
            pick_anchors = partial(
                _pick_anchors, window=min_length, anchor_length=max(anchor_length, 1)
            )
            cuts = materialize(
                _plan_cuts(
                    materialize(pieces.mapInArrow(pick_anchors, _ANCHORS_SCHEMA)),
                    bucket_copies,
                )
            )
            results = materialize(
                _search_buckets(
                    materialize(_assign_buckets(pieces, cuts, min_length)), min_length
                )
            )
            repeats.append(results.filter(F.col("length").isNotNull()))
            pieces = results.filter(F.col("length").isNull())
            if pieces.isEmpty():
                break
        spans_by_doc = write_intermediate_table(
            union_by_name(repeats)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set(F.struct("offset", "length")).alias("marks"))
        )
    return skew_join(
        texts, spans_by_doc, DOCUMENT_KEY, "left", nulls_match=True
    ).mapInArrow(_remove_marked_spans, _RESULT_SCHEMA)


def _split_into_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping pieces to limit task memory. Each window belongs to exactly one piece."""
    last_start = F.length("text").cast("long") - window
    piece_text = F.substring(
        "text", F.col("offset").cast("int") + 1, _WINDOWS_PER_PIECE + window - 1
    )
    return (
        texts.filter(last_start >= 0)
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), last_start, F.lit(_WINDOWS_PER_PIECE))),
        )
        .withColumns({"piece": F.col("offset"), "text": piece_text})
    )


def _plan_cuts(anchors: DataFrame, bucket_copies: int) -> DataFrame:
    """List each piece's window runs with a recurring anchor, plus bucket key (``home``) and salt count (``parts``)."""
    # Order locations by document first so that all anchors in a passage get the same bucket key.
    location = F.shiftleft(F.xxhash64(*DOCUMENT_KEY), 22) + F.floor(
        F.col("start") / _STRETCH
    )
    n_salts = F.pow(
        2, F.greatest(F.ceil(F.log2(F.count("*") / bucket_copies)), F.lit(0))
    ).cast("long")
    recurring = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("uses").alias("uses"),
            F.min(location).alias("home"),
            n_salts.alias("parts"),
        )
        .filter(F.col("uses") > 1)
    )
    return (
        skew_join(anchors.drop("uses"), recurring, "anchor")
        .groupBy(*_PIECE_KEY)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "windows", "home", "parts"))
            ).alias("cuts")
        )
    )


def _assign_buckets(pieces: DataFrame, cuts: DataFrame, window: int) -> DataFrame:
    """Assign candidate pieces to salted buckets. Salts are non-deterministic, so the result must be materialised."""
    candidates = skew_join(pieces, cuts, _PIECE_KEY, nulls_match=True).mapInArrow(
        partial(_cut_pieces, window=window), _PIECES_SCHEMA
    )
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "parts")
    return candidates.withColumn("bucket", F.xxhash64("home", "parts", salt)).drop(
        "home"
    )


def _search_buckets(pieces: DataFrame, window: int) -> DataFrame:
    """Return repeated spans (non-null ``length``) and pieces for the next pass (non-null ``text``)."""
    return (
        pieces.repartition(get_shuffle_partitions(pieces), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_search_batches, window=window), _FINDINGS_SCHEMA)
        .withColumn("piece", F.monotonically_increasing_id())
    )


def _pick_anchors(
    batches: Iterable[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of windows with the same anchor. ``uses`` counts the anchor's occurrences in the run."""
    for block in iter_text_blocks(batches):
        data, lengths = flatten_bytes(block.column("text"))
        starts = window_starts(lengths, window)
        if not len(starts):
            continue
        prefixes = sliding_uint64(data) << np.uint64(8 * max(8 - anchor_length, 0))
        candidates = (prefixes + GOLDEN_GAMMA) * GOLDEN_GAMMA & np.uint64(
            0xFFFFFFFF00000000
        ) | np.arange(len(data), dtype=np.uint64)
        minimizers = _sliding_minimum(candidates, window - anchor_length + 1)[starts]
        run_starts, window_counts = find_runs(minimizers)
        starts = starts[run_starts]
        positions = (minimizers[run_starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)

        anchors = mix64(prefixes[positions + max(anchor_length - 8, 0)])
        for byte_offset in range(0, anchor_length - 8, 8):
            anchors = mix64(anchors ^ prefixes[positions + byte_offset])
        rows, starts = _locate(block, lengths, starts)
        # Periodic text selects the same anchor repeatedly, so collapse those runs to one row per _STRETCH bytes.
        run_starts, occurrences = find_runs(rows, anchors, starts // _STRETCH)
        yield _with_columns(
            block.select(_PIECE_KEY).take(rows[run_starts]),
            start=starts[run_starts],
            windows=np.add.reduceat(window_counts, run_starts),
            anchor=anchors[run_starts].view(np.int64),
            uses=occurrences,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _cut_pieces(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the planned window runs, merging adjacent runs with the same bucket key."""
    for block in iter_text_blocks(batches):
        data, lengths = flatten_bytes(block.column("text"))
        rows, (starts, window_counts, bucket_keys, n_salts) = _unnest(
            block.column("cuts")
        )
        cumulative_gaps = starts - lengths_to_offsets(window_counts)[:-1]
        run_starts, _ = find_runs(
            rows, bucket_keys, n_salts, cumulative_gaps, starts // (4 * _STRETCH)
        )
        rows = rows[run_starts]
        starts = starts[run_starts]
        sizes = np.add.reduceat(window_counts, run_starts) + window - 1
        block_offsets = (lengths_to_offsets(lengths)[:-1] - column(block, "offset"))[
            rows
        ] + starts
        yield _with_columns(
            block.select(DOCUMENT_KEY).take(rows),
            offset=starts,
            home=bucket_keys[run_starts],
            parts=n_salts[run_starts],
            text=to_binary_array(data[concat_ranges(block_offsets, sizes)], sizes),
        )


def _search_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Search similarly sized buckets together, since their suffix arrays take a similar number of steps to build."""
    for batch in map(
        _deduplicate_pieces, rebatch_by_key(batches, "bucket", _HELD_BYTES)
    ):
        run_starts, counts = find_runs(column(batch, "bucket"))
        sizes = np.add.reduceat(flatten_bytes(batch.column("text"))[1], run_starts)
        order = sizes.argsort()
        for bucket_slice in slices_by_weight(sizes[order], _SORTED_BYTES):
            buckets = order[bucket_slice]
            yield from _find_repeats(
                batch.take(concat_ranges(run_starts[buckets], counts[buckets])),
                sizes[buckets],
                window,
            )


def _deduplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate pieces within each bucket, collecting the locations of all occurrences in ``copies``."""
    buckets = column(pieces, "bucket")
    text_codes = pieces.column("text").dictionary_encode().indices.to_numpy()
    order = np.lexsort((text_codes, buckets))
    run_starts, counts = find_runs(buckets[order], text_codes[order])
    locations = pieces.select(_LOCATION_KEY).take(order).to_struct_array()
    return _with_columns(
        pieces.take(order[run_starts]), copies=to_list_array(locations, counts)
    )


def _find_repeats(
    pieces: pa.RecordBatch, bucket_sizes: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    data, lengths = flatten_bytes(pieces.column("text"))
    is_window_start = np.zeros(len(data), bool)
    is_window_start[window_starts(lengths, window)] = True
    suffixes = build_suffix_arrays(data, bucket_sizes)
    suffixes = suffixes[is_window_start[suffixes]]
    run_starts, run_lengths = find_runs_from_breaks(
        _differs_from_next(data, suffixes, window), len(suffixes)
    )
    piece_ids = lengths_to_segment_ids(lengths)
    offsets = lengths_to_offsets(lengths)
    occurrences = np.add.reduceat(
        pieces.column("copies").value_lengths().to_numpy()[piece_ids[suffixes]],
        run_starts,
    )

    def merge_windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge consecutive windows into spans and return each span's piece index, offset in the piece, and length."""
        starts = np.sort(starts)
        first_indices, window_counts = find_runs(
            piece_ids[starts], starts - np.arange(len(starts))
        )
        rows = piece_ids[starts[first_indices]]
        return rows, starts[first_indices] - offsets[rows], window_counts + window - 1

    rows, starts, sizes = merge_windows(suffixes[(occurrences > 1).repeat(run_lengths)])
    copies = pieces.column("copies").take(rows)
    locations = pa.RecordBatch.from_struct_array(copies.flatten())
    span_ids = copies.value_parent_indices().to_numpy()
    yield _with_columns(
        locations,
        offset=column(locations, "offset") + starts[span_ids],
        length=sizes[span_ids],
        text=pa.nulls(len(span_ids), pa.binary()),
    )

    distinct_starts = np.minimum.reduceat(suffixes, run_starts)
    rows, starts, sizes = merge_windows(
        distinct_starts[column(pieces, "parts")[piece_ids[distinct_starts]] > 1]
    )
    yield _with_columns(
        pieces.select(DOCUMENT_KEY).take(rows),
        offset=column(pieces, "offset")[rows] + starts,
        length=pa.nulls(len(sizes), pa.int64()),
        text=to_binary_array(data[concat_ranges(offsets[rows] + starts, sizes)], sizes),
    )


def _differs_from_next(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    windows = np.ndarray(
        len(data) - window + 1, f"S{window}", np.ascontiguousarray(data), strides=(1,)
    )
    step = max(_SORTED_BYTES // window, 1)
    chunks = (
        windows[starts[offset : offset + step + 1]]
        for offset in range(0, len(starts), step)
    )
    return np.concatenate([chunk[1:] != chunk[:-1] for chunk in chunks])


def _remove_marked_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        data, lengths = flatten_bytes(block.column("text"))
        offsets = lengths_to_offsets(lengths)
        rows, (starts, sizes) = _unnest(block.column("marks"))
        order = (offsets[rows] + starts).argsort()
        starts = offsets[rows] + starts[order]
        max_ends = np.maximum.accumulate(starts + sizes[order])
        run_starts, run_lengths = find_runs_from_breaks(
            (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1]), len(rows)
        )
        rows = rows[run_starts]
        starts = starts[run_starts]
        ends = max_ends[run_starts + run_lengths - 1]

        boundaries = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(data)])
        )
        keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(
            np.diff(boundaries)
        )
        n_removed = np.bincount(rows, ends - starts, len(lengths)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield _with_columns(
            block.select(["doc_id"]),
            n_bytes=lengths,
            spans=to_list_array(spans, np.bincount(rows, minlength=len(lengths))),
            kept=to_binary_array(data[keep_mask], lengths - n_removed),
        )


def _locate(
    pieces: pa.RecordBatch, lengths: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map positions in the concatenated pieces to row indices and document offsets."""
    offsets = lengths_to_offsets(lengths)
    rows = offsets.searchsorted(positions, "right") - 1
    return rows, positions - offsets[rows] + column(pieces, "offset")[rows]


def _unnest(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per struct field."""
    rows = lengths_to_segment_ids(lists.value_lengths().fill_null(0).to_numpy())
    return rows, [field.to_numpy() for field in lists.flatten().flatten()]


def _with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**dict(zip(batch.column_names, batch.columns, strict=True)), **columns}
    )
