"""Brute-force reference implementations for operations that have no reference SQL query."""

from __future__ import annotations

import itertools
import math
import statistics
from collections import defaultdict
from collections.abc import Iterable


def levenshtein_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_near_duplicates(contacts: Iterable[tuple]) -> list[tuple]:
    customers_by_city = defaultdict(set)
    for customer_id, name, _, city in contacts:
        if None not in (customer_id, name, city) and name.strip(" "):
            customers_by_city[city].add((customer_id, name.lower().strip(" ")))
    min_distances = {}
    for customers in customers_by_city.values():
        for (id_a, name_a), (id_b, name_b) in itertools.combinations(
            sorted(customers), 2
        ):
            if id_a != id_b and (
                distance := levenshtein_distance(name_a, name_b)
            ) < min_distances.get((id_a, id_b), 3):
                min_distances[id_a, id_b] = distance
    return [(*pair, distance) for pair, distance in min_distances.items()]


def compute_payment_bounds(payments: Iterable[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for _, _, payment_type, installments, value in set(payments):
        if value is not None and value > 0:
            groups[payment_type, installments].append(float(value))
    return [
        (*group_key, len(values), *_trim_outliers(values))
        for group_key, values in groups.items()
    ]


def roc_auc(labeled_scores: Iterable[tuple[bool, float]]) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    negatives = positives = concordant_pairs = 0
    for _, tied_rows in itertools.groupby(
        sorted(labeled_scores, key=lambda row: row[1]), key=lambda row: row[1]
    ):
        labels = [label for label, _ in tied_rows]
        concordant_pairs += sum(labels) * (negatives + labels.count(False) / 2)
        positives = positives + sum(labels)
        negatives = negatives + labels.count(False)
    return concordant_pairs / (positives * negatives)


def _trim_outliers(values: list[float]) -> tuple:
    iterations = 0
    while len(set(values)) > 1:
        log_values = [math.log(value) for value in values]
        mean, max_deviation = statistics.fmean(log_values), 3 * statistics.stdev(
            log_values
        )
        inliers = [
            value for value in values if abs(math.log(value) - mean) <= max_deviation
        ]
        if len(inliers) == len(values):
            break
        values, iterations = inliers, iterations + 1
    return (
        len(values),
        iterations,
        min(values),
        max(values),
        statistics.geometric_mean(values),
    )
