"""Word shingle sets, MinHash signatures and exact intersection counts for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillgate.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from tillgate.llm.texts import split_words

SIGNATURE_SIZE = 128
_COLUMN_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles and the shingle count per text.

    A text with fewer than ``size`` words produces a single shingle of all its words. A text with no words has none.
    """
    words = split_words(texts)
    counts = np.where(words.per_text > 0, np.maximum(words.per_text - size + 1, 1), 0)
    # Zero-pad each text so that short texts still fill one shingle.
    offsets = lengths_to_offsets(words.per_text + size)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.per_text)] = words.hashes
    starts = concat_ranges(offsets[:-1], counts)
    hashes = np.zeros(counts.sum(), np.uint64)
    for shift in range(size):
        hashes = hashes * GOLDEN_GAMMA + padded[shift:][starts]
    hashes = mix64(hashes)
    text_ids = lengths_to_segment_ids(counts)

    dedup_keys = hashes + text_ids.astype(np.uint64)
    order = dedup_keys.argsort()
    is_first = np.zeros(len(hashes), bool)
    is_first[order[find_runs(dedup_keys[order])[0]]] = True
    return hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))


def compute_fingerprints(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return an order-independent fingerprint of two 64-bit values for each set."""
    sums = np.zeros((len(counts), 2), np.uint64)
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    sums[counts > 0] = np.column_stack(
        (np.add.reduceat(hashes, starts), np.add.reduceat(mix64(hashes), starts))
    )
    return sums


def compute_minhash_signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each set's MinHash signature, 16 bits per permutation. The match rate estimates Jaccard similarity."""
    elements = (hashes >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    multipliers = (
        mix64(np.arange(SIGNATURE_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(counts), SIGNATURE_SIZE), np.uint16)
    signatures[counts > 0] = (
        np.column_stack(
            [
                np.minimum.reduceat(elements * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        >> 1
    )
    return signatures


def count_pairwise_intersections(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes as a strictly upper triangular matrix. The number of sets must be bounded."""
    order = hashes.argsort()
    _, doc_freqs = find_runs(hashes[order])
    rows = lengths_to_segment_ids(counts)[order[(doc_freqs > 1).repeat(doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersections = np.zeros((len(counts), len(counts)), np.int64)
    offsets = lengths_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, len(doc_freqs))
        incidence = np.zeros((len(counts), end - start), np.float32)
        incidence[
            rows[offsets[start] : offsets[end]],
            lengths_to_segment_ids(doc_freqs[start:end]),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return np.triu(intersections, 1)
