"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run in which all keys are constant."""
    breaks = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        breaks |= key[1:] != key[:-1]
    return find_runs_from_breaks(breaks, len(keys[0]))


def find_runs_from_breaks(
    breaks: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths for ``size`` elements, given a mask of breaks between adjacent elements."""
    is_boundary = np.empty(size + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    is_boundary[1:-1] = breaks
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``max_weight``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every offset of a byte array, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    words = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_ids = long_spans.repeat(counts)
        offsets = 8 * concat_ranges(1, counts)
        tail_words = (
            words[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_words + offsets.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(counts)[:-1],
        )
    return hashes


def hash_windows(token_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` token hashes. The result is indexed by window start."""
    n_windows = max(len(token_hashes) - width + 1, 0)
    hashes = token_hashes[:n_windows].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += token_hashes[shift : shift + n_windows]
    return mix64(hashes)


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the start offset of each ``width``-element window that fits within one of the concatenated sequences."""
    return concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - width + 1, 0)
    )


def compress_uint64(values: np.ndarray) -> bytes:
    """Compress uint64 values with zstd, splitting them into byte planes so that small values compress well."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(4, "little") + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress_uint64(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_uint64`."""
    count = int.from_bytes(compressed[:4], "little")
    planes = np.frombuffer(pa.decompress(compressed[4:], 8 * count, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<u8").ravel()


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as base-128 varints, and return the bytes and each value's encoded size.

    The high bit marks the last byte of each value.
    """
    sizes = 1 + np.searchsorted(128 ** np.arange(1, 9), values, "right")
    encoded = (values.repeat(sizes) >> 7 * concat_ranges(0, sizes) & 127).astype(
        np.uint8
    )
    encoded[sizes.cumsum() - 1] |= 128
    return encoded, sizes


def decode_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by :func:`encode_varints`."""
    starts, sizes = find_runs_from_breaks(encoded[:-1] >= 128, len(encoded))
    return np.add.reduceat(
        (encoded & 127).astype(np.int64) << 7 * concat_ranges(0, sizes), starts
    )


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value lengths of a string or binary column without nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and lengths. The inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches. Groups must be of bounded size."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group_start = int(find_runs(column(batch, key))[0][-1])
        continues_group = (
            buffered
            and not last_group_start
            and buffered[-1].column(key)[-1] == batch.column(key)[0]
        )
        complete = [
            part
            for part in (*buffered, batch.slice(0, last_group_start))
            if part.num_rows
        ]
        if (
            complete
            and not continues_group
            and sum(part.nbytes for part in complete) >= min_bytes
        ):
            yield pa.concat_batches(complete)
            buffered = [batch.slice(last_group_start)]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict. Intended for tables that store one large block per row."""
    for batch in batches:
        yield from batch.to_pylist()
