"""A small character-level bidirectional LSTM with CRF transitions, trained and run in NumPy.

See Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging" (2015). Tag 0 is plain text. The batch
dimension (one entry per window) is the last axis, and both LSTM directions are computed in one matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillgate.llm.arrays import lengths_to_offsets, concat_ranges

# Each ASCII character has its own symbol, except that all digits share one. Non-ASCII maps to the last symbol.
_SYMBOL_TABLE = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(129)], np.uint8
)
_PAD_SYMBOL = ord("\n")
_EMBEDDING, _HIDDEN = 8, 16
# The LSTM batch size, and the maximum number of windows whose scores are buffered for decoding.
_WINDOWS_AT_ONCE, _WINDOWS_HELD = 512, 8192


def encode_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as one symbol per code point, and return the concatenated symbols and each text's length."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return _SYMBOL_TABLE.take(code_points, mode="clip"), np.array(
        [len(text) for text in texts], np.int64
    )


class Tagger(NamedTuple):
    """BiLSTM-CRF weights. The gate inputs are the symbol embedding, the previous hidden state and a constant 1."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_tags: int, rng: np.random.Generator) -> Tagger:
        """Initialize random weights, biased so that everything is tagged as plain text."""
        gates = rng.normal(0, 0.15, (2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1))
        gates[:, _HIDDEN : 2 * _HIDDEN, -1] = 0.5
        weights = (
            rng.normal(0, 0.5, (_EMBEDDING, len(_SYMBOL_TABLE))),
            gates,
            rng.normal(0, 0.1, (2, n_tags, _HIDDEN)),
            3.0 * (np.arange(n_tags) == 0)[:, None],
            np.eye(n_tags),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def tag(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        *,
        width: int = 384,
        overlap: int = 64,
    ) -> np.ndarray:
        """Predict a tag for each symbol of the concatenated texts.

        Each text is decoded in overlapping windows. The paths of adjacent windows are then stitched together at a
        position where they agree, as close to the middle of the overlap as possible. Both windows have the most
        context there, and spans that cross a window boundary stay intact.
        """
        stride = width - overlap
        window_counts = np.maximum(-(-(lengths - overlap) // stride), 1)
        text_offsets = lengths_to_offsets(window_counts * stride + overlap)
        window_offsets = stride * concat_ranges(0, window_counts)
        padded = np.full(text_offsets[-1], _PAD_SYMBOL, np.uint8)
        padded[concat_ranges(text_offsets[:-1], lengths)] = symbols
        windows = sliding_window_view(padded, width)[
            text_offsets[:-1].repeat(window_counts) + window_offsets
        ]
        chunks = np.array_split(windows, math.ceil(len(windows) / _WINDOWS_HELD))
        paths = np.concatenate([self.best_paths(chunk) for chunk in chunks])

        continuations = np.flatnonzero(window_offsets)
        mismatches = paths[continuations - 1, stride:] != paths[continuations, :overlap]
        stitch_points = (
            np.abs(np.arange(overlap) - overlap // 2) + overlap // 4 * mismatches
        ).argmin(axis=1)
        starts = np.zeros(len(paths), np.int64)
        ends = lengths.repeat(window_counts) - window_offsets
        starts[continuations], ends[continuations - 1] = (
            stitch_points,
            stride + stitch_points,
        )
        return paths[
            (np.arange(width) >= starts[:, None]) & (np.arange(width) < ends[:, None])
        ]

    def emissions(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute emission scores by position, tag and window. ``tape`` records activations for :meth:`gradients`."""
        steps, batch_size = symbols.shape
        symbols = symbols.astype(np.intp, order="C")
        dtype = self.gates.dtype
        # The loop processes every character of the corpus, so it operates in place on whole, contiguous blocks.
        weights = np.ascontiguousarray(
            self.gates.reshape(2, 4, _HIDDEN, -1).swapaxes(0, 1)
        )
        inputs = _aligned_zeros((2, _EMBEDDING + _HIDDEN + 1, batch_size), dtype)
        activations = _aligned_zeros((6, 2, _HIDDEN, batch_size), dtype)
        input_gate, forget_gate, output_gate, candidate, cell, tanh_cell = activations
        gates = activations[:4]
        sigmoid_gates = activations[:3]
        hidden = inputs[:, _EMBEDDING:-1]
        inputs[:, -1] = 1

        scores = np.tile(self.bias, (steps, 1, batch_size))
        for step in range(steps):
            for direction, position in enumerate((step, -1 - step)):
                self.embedding.take(
                    symbols[position],
                    axis=1,
                    out=inputs[direction, :_EMBEDDING],
                    mode="clip",
                )
            np.matmul(weights, inputs, out=gates)
            # Sigmoid is a scaled and shifted tanh, so one tanh call covers all four gates.
            np.tanh(gates, out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=tanh_cell)
            np.tanh(cell, out=tanh_cell)
            if tape is not None:
                tape.append((inputs.copy(), activations.copy()))
            for direction, position in enumerate((step, -1 - step)):
                np.multiply(
                    output_gate[direction], tanh_cell[direction], out=hidden[direction]
                )
                scores[position] += self.output[direction] @ hidden[direction]
        return scores

    def best_paths(self, windows: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each window, skipping Viterbi for windows that are provably plain text."""
        candidate_rows, candidate_emissions = [], []
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            emissions = self.emissions(windows[start : start + _WINDOWS_AT_ONCE].T)
            rows = np.flatnonzero(_best_run_bound(emissions, self.transitions) >= 0)
            candidate_rows.append(start + rows)
            candidate_emissions.append(emissions.take(rows, axis=2))
        tags = np.zeros(windows.shape, np.uint8)
        tags[np.concatenate(candidate_rows)] = _viterbi_decode(
            np.concatenate(candidate_emissions, axis=2), self.transitions
        ).T
        return tags

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> Tagger:
        """Compute the gradient of the tags' negative log-likelihood using backpropagation through time."""
        tape: list = []
        d_emissions, d_transitions = _crf_gradients(
            self.emissions(symbols, tape), self.transitions, tags
        )
        d_scores = np.stack((d_emissions, d_emissions[::-1]), axis=1)
        d_gates = np.zeros_like(self.gates)
        d_output = np.zeros_like(self.output)
        d_embedded = np.empty(
            (len(tape), 2, _EMBEDDING, tags.shape[1]), self.gates.dtype
        )
        d_hidden = d_cell = 0
        for step in reversed(range(len(tape))):
            inputs, (
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                cell,
                tanh_cell,
            ) = tape[step]
            d_output += d_scores[step] @ (output_gate * tanh_cell).mT
            d_hidden = d_hidden + self.output.mT @ d_scores[step]
            d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell * tanh_cell)
            cell_update = input_gate * candidate
            d_per_gate = (
                2 * d_cell * cell_update * (1 - input_gate),
                2 * d_cell * (cell - cell_update) * (1 - forget_gate),
                2 * d_hidden * output_gate * tanh_cell * (1 - output_gate),
                d_cell * (input_gate - cell_update * candidate),
            )
            d_preactivations = np.concatenate(d_per_gate, axis=1)
            d_gates += d_preactivations @ inputs.mT
            d_inputs = self.gates.mT @ d_preactivations
            d_embedded[step], d_hidden, d_cell = (
                d_inputs[:, :_EMBEDDING],
                d_inputs[:, _EMBEDDING:-1],
                d_cell * forget_gate,
            )

        d_per_position = (d_embedded[:, 0] + d_embedded[::-1, 1]).swapaxes(0, 1)
        d_embedding = np.array(
            [
                np.bincount(symbols.ravel(), d_feature.ravel(), len(_SYMBOL_TABLE))
                for d_feature in d_per_position
            ]
        )
        return Tagger(
            d_embedding,
            d_gates,
            d_output,
            d_emissions.sum(axis=(0, 2))[:, None],
            d_transitions,
        )


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    *,
    steps: int,
    width: int = 96,
    batch_size: int = 48,
    seed: int = 0,
) -> Tagger:
    """Fit a tagger with Adam on random windows of one long tagged sequence."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(n_tags, rng)
    if not tags.any():
        return tagger
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        indices = (
            rng.integers(len(symbols), size=batch_size) + np.arange(width)[:, None]
        ) % len(symbols)
        gradients = tagger.gradients(symbols[indices], tags[indices])
        clip_divisor = max(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients)) / batch_size, 1
        )
        learning_rate = (
            0.03
            * min(2 * (1 - step / (steps + 1)), 1)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            tagger, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * ((gradient / clip_divisor) ** 2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array so that SIMD accesses do not cross cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + 64, np.uint8)
    return buffer[-buffer.ctypes.data % 64 :][:n_bytes].view(dtype).reshape(shape)


def _best_run_bound(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a per-window upper bound on the score gain of any run of nonzero tags over plain text."""
    relative_transitions = transitions - transitions[0, 0]
    continue_scores = relative_transitions[1:, 1:].max(axis=0)
    gains = (
        reduce(
            np.maximum,
            (emissions[:, tag] + score for tag, score in enumerate(continue_scores, 1)),
        )
        - emissions[:, 0]
    )
    entry_score = (relative_transitions[0, 1:] - continue_scores).max()
    exit_score = relative_transitions[1:, 0].max()
    # Each row becomes the best gain of a run ending there. No entry or exit transition applies at the window edges.
    gains[0] -= continue_scores.min()
    for step in range(1, len(gains)):
        gains[step] += np.maximum(gains[step - 1], entry_score)
    return np.maximum(gains.max(axis=0) + exit_score, gains[-1])


def _viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag paths, overwriting the emissions in ``scores`` with the best path scores at each position."""
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(scores), scores.shape[2]), np.uint8)
    tags[-1] = scores[-1].argmax(axis=0)
    for step in range(len(scores) - 2, -1, -1):
        tags[step] = (scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute emission and transition gradients (expected minus observed counts) using forward-backward."""
    n_tags = len(transitions)
    exp_emissions = np.exp(
        (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    )
    exp_transitions = np.exp(transitions.astype(np.float64))
    # Both passes include the current position's emission, and are normalized to avoid underflow on long windows.
    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    for step in range(1, len(exp_emissions)):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        forward[step] /= forward[step].sum(axis=0)
        backward[-1 - step] *= exp_transitions @ backward[-step]
        backward[-1 - step] /= backward[-1 - step].sum(axis=0)

    marginals = forward.copy()
    marginals[:-1] *= exp_transitions @ backward[1:]
    normalizers = marginals.sum(axis=1, keepdims=True)
    expected = exp_transitions * ((forward / normalizers)[:-1] @ backward[1:].mT).sum(
        axis=0
    )
    observed = np.bincount(
        (tags[:-1].astype(np.intp) * n_tags + tags[1:]).ravel(), minlength=n_tags**2
    )
    d_emissions = marginals / normalizers - (
        tags[:, None] == np.arange(n_tags)[:, None]
    )
    return d_emissions.astype(emissions.dtype), expected - observed.reshape(
        n_tags, n_tags
    )
