"""Rank documents by quality with a Bradley-Terry model and threshold at a corpus quantile.

A document's strength is a weighted sum of its features. The probability that one document is preferred to another is
the logistic function of their difference in strength. Weights are fitted on a bounded sample of preference pairs,
while features, strengths and the quantile are computed over the full corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_segment_ids,
    find_runs,
    hash_windows,
    window_starts,
)
from tillgate.llm.texts import (
    DOCUMENT_KEY,
    select_keyed_texts,
    split_words,
    iter_text_blocks,
)
from tillgate.operators.joins import skew_join
from tillgate.operators.sampling import bounded_sample
from tillgate.session import create_local_dataframe, write_intermediate_table

# The fraction of a text in each character class is a feature. All other bytes count as letters.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>\"'",
    "rules": "-_=|/\\",
    "symbols": "#$%&*+@^`~",
}
_WORD_FEATURES = (
    "log_words",
    "short_words",
    "long_words",
    "doubled_words",
    "word_repeats",
    "top_word",
    "pair_repeats",
    "phrase_repeats",
)
FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES)

# Training set quantiles used as knots, where a feature's slope can change.
_KNOT_QUANTILES = (0.0, 0.25, 0.5, 0.75)
# Bin width of the strength histogram. Binning on an asinh scale keeps the bin count small for any corpus.
_BIN_WIDTH = 1 / 1024


@dataclass(frozen=True)
class Ranker:
    """Piecewise linear strength model. ``bends`` (the knots) and ``slopes`` each have one row per feature."""

    bends: np.ndarray
    slopes: np.ndarray

    def strength(self, features: Column) -> Column:
        @F.arrow_udf("double")
        def predict_strength(batch: pa.Array) -> pa.Array:
            return pa.array(
                (
                    _hinge_basis(_to_feature_matrix(batch), self.bends)
                    * self.slopes.ravel()
                ).sum(axis=1)
            )

        return predict_strength(features)


def classify(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_pairs: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``strength``, ``score`` and ``accepted`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; a document labeled 1 is preferred to one labeled 0. Other labels and
    unknown or null ids are ignored. Training uses at most ``max_pairs`` pairs. The bottom ``reject_share`` of rows is
    rejected, defaulting to the fraction that best matches the labels. ``score`` is the probability of being preferred
    to a document at that threshold, so rows scoring at least 0.5 are accepted. Tied rows get the same prediction.

    Null text is treated as empty. Ids may be null or duplicated, extra columns are ignored, and empty input returns
    no rows. Unless there is both a positive and a negative example, every row scores 0.5 and is accepted.
    """
    features = write_intermediate_table(extract_text_features(docs))
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = write_intermediate_table(
        valid_labels.join(features, "doc_id", "semi")
    )
    ranker = fit_ranker(
        features, sample_preference_pairs(valid_labels, max_pairs), max_pairs=max_pairs
    )
    ranked = write_intermediate_table(
        features.select(
            *DOCUMENT_KEY, ranker.strength(F.col("features")).alias("strength")
        )
    )

    threshold = 0.0
    if ranker.slopes.any():
        histogram = StrengthHistogram.of(ranked, valid_labels)
        threshold = histogram.quantile(
            histogram.agreeing_share() if reject_share is None else reject_share
        )
    score = (1 + F.tanh((F.col("strength") - threshold) / 2)) / 2
    return ranked.withColumns({"score": score, "accepted": score >= 0.5})


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the :data:`FEATURES` array, computed only from each document's full text."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            values = _compute_features(block.column("text")).astype(np.float32).ravel()
            features = to_list_array(values, np.full(block.num_rows, len(FEATURES)))
            yield block.select(DOCUMENT_KEY).append_column("features", features)

    return select_keyed_texts(docs).mapInArrow(
        featurize_batches, "doc_id long, text_hash long, features array<float>"
    )


def sample_preference_pairs(labels: DataFrame, max_pairs: int) -> DataFrame:
    """Deterministically sample up to ``max_pairs`` pairs of ``winner`` (quality 1) and ``loser`` (quality 0) ids."""

    def sample_ids(quality: int) -> list[int]:
        ids = labels.filter(F.col("quality") == quality).select("doc_id").dropna()
        sample = [row[0] for row in bounded_sample(ids, max_pairs).collect()]
        return (
            np.random.default_rng(quality)
            .permutation(np.resize(sample, max_pairs))
            .tolist()
            if sample
            else []
        )

    pairs = sorted(set(zip(sample_ids(1), sample_ids(0), strict=False)))
    return create_local_dataframe(labels.sparkSession, pairs, "winner long, loser long")


def fit_ranker(
    features: DataFrame,
    pairs: DataFrame,
    *,
    max_pairs: int = 20_000,
    penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker by minimising the logistic loss of ``winner`` minus ``loser`` on up to ``max_pairs`` sampled pairs.

    ``features`` comes from :func:`extract_text_features`. Pairs with an unknown id are ignored; if none remain, all
    strengths are 0. ``penalty`` is the L2 regularisation coefficient for the standardised feature weights.
    """
    sample = bounded_sample(pairs.select("winner", "loser"), max_pairs)
    pair_docs = sample.select(
        "winner", "loser", F.explode(F.array("winner", "loser")).alias("doc_id")
    )
    feature_aggs = [
        F.min(F.when(F.col("doc_id") == F.col(side), F.col("features")))
        for side in ("winner", "loser")
    ]
    examples = (
        features.join(pair_docs, "doc_id")
        .groupBy("winner", "loser")
        .agg(feature_aggs[0].alias("won"), feature_aggs[1].alias("lost"))
        .dropna()
        .toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])
    )
    if not examples.num_rows:
        return Ranker(np.zeros((len(FEATURES), 1)), np.zeros((len(FEATURES), 1)))

    x_winner, x_loser = (
        _to_feature_matrix(examples.column(name).combine_chunks())
        for name in ("won", "lost")
    )
    knots = np.quantile(np.concatenate((x_winner, x_loser)), _KNOT_QUANTILES, axis=0).T
    differences = _hinge_basis(x_winner, knots) - _hinge_basis(x_loser, knots)
    # Floor the scale so that a feature that is nearly constant in the sample cannot dominate an outlier's score.
    scales = np.maximum(np.sqrt((differences**2).mean(axis=0)), 0.02)
    return Ranker(
        knots,
        (_fit_logistic_weights(differences / scales, penalty) / scales).reshape(
            knots.shape
        ),
    )


@dataclass(frozen=True)
class StrengthHistogram:
    """Counts of rows, positive labels and negative labels per non-empty strength bin, in ascending bin order."""

    bins: np.ndarray
    rows: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(cls, ranked: DataFrame, labels: DataFrame) -> StrengthHistogram:
        counts = (
            skew_join(ranked, labels, "doc_id", "left")
            .groupBy(F.floor(F.asinh("strength") / _BIN_WIDTH))
            .agg(
                F.count("*"),
                F.count_if(F.col("quality") == 1),
                F.count_if(F.col("quality") == 0),
            )
        )
        return cls(*np.array(sorted(counts.collect())).T)

    def quantile(self, fraction: float) -> float:
        """Return the threshold between bins whose cumulative row fraction is closest to ``fraction``."""
        return float(
            np.sinh(
                self._cuts()[np.abs(self._shares() - fraction).argmin()] * _BIN_WIDTH
            )
        )

    def agreeing_share(self) -> float:
        """Return the rejection fraction with the fewest label errors, breaking ties towards the midpoint strength."""
        errors = np.concatenate(([0], np.cumsum(self.good - self.bad)))
        best = np.flatnonzero(errors == errors.min())
        strengths = np.sinh(self._cuts()[best] * _BIN_WIDTH)
        return float(
            self._shares()[
                best[np.abs(strengths - (strengths[0] + strengths[-1]) / 2).argmin()]
            ]
        )

    def _cuts(self) -> np.ndarray:
        return np.concatenate(
            (
                self.bins[:1] - 1,
                (self.bins[:-1] + 1 + self.bins[1:]) / 2,
                self.bins[-1:] + 2,
            )
        )

    def _shares(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.rows))) / self.rows.sum()


def _fit_logistic_weights(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Fit logistic regression with Newton's method. The intercept is omitted because it cancels within a pair."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(100):
        p_error = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = penalty * weights - differences.T @ p_error / n_pairs
        hessian = (
            differences.T * (p_error * (1 - p_error))
        ) @ differences / n_pairs + penalty * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().astype(np.float64).reshape(-1, len(FEATURES))


def _hinge_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.maximum(features[:, :, None] - knots, 0).reshape(
        len(features), knots.size
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, lengths = flatten_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    n_classes = len(_CHARACTER_CLASSES) + 1
    flat_indices = np.repeat(
        np.arange(len(texts)) * n_classes, lengths
    ) + byte_to_class.take(data)
    char_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )[:, 1:]

    words = split_words(texts)
    text_ids = lengths_to_segment_ids(words.per_text)

    def count_repeats(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the total n-gram repeat count and the most frequent n-gram's repeat count for each text."""
        starts = window_starts(words.per_text, n)
        keys = np.sort(
            text_ids[starts].astype(np.uint64) << 40
            | hash_windows(words.hashes, n)[starts] >> 24
        )
        run_starts, counts = find_runs(keys)
        run_text_ids = (keys[run_starts] >> 40).astype(np.int64)
        max_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(max_repeats, run_text_ids, counts - 1)
        return np.bincount(run_text_ids, counts - 1, len(texts)), max_repeats

    bigram_starts = window_starts(words.per_text, 2)
    doubled = bigram_starts[
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    ]
    word_counts = (
        np.bincount(text_ids[selector], minlength=len(texts))
        for selector in (words.lengths < 4, words.lengths > 11, doubled)
    )
    word_stats = np.column_stack(
        (*word_counts, *count_repeats(1), count_repeats(2)[0], count_repeats(5)[0])
    )
    # Ratios are noisy for very short texts, so smooth the denominators to shrink them towards 0.
    return np.column_stack(
        (
            char_counts / (lengths[:, None] + 20),
            np.log1p(words.per_text),
            word_stats / (words.per_text[:, None] + 3),
        )
    )
