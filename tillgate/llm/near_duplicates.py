"""Near-duplicate document detection using a chosen-path set similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each tree node samples ``1 / threshold`` MinHash signature positions on average, and routes its documents to child
   nodes by their values at those positions. Similar documents stay together on some path, while others diverge.
   A node splits until it is small, or until its documents are so similar that splitting no longer separates them.
   Enough independent trees are built to find a pair at the threshold with the target recall.
3. Signatures are compared pairwise within small leaves, producing *clusters* of candidate duplicates.
4. Candidates are verified on full shingle sets. The trees produce heavily overlapping clusters, so texts are not
   shuffled to each one. Instead, a document is assigned to one size-bounded *bucket* (the ``shelf`` column) with other
   members of its clusters, and each bucket is compared pairwise. If a cluster still spans several buckets and
   components, documents outside its largest component are compared against its other buckets. Tasks emit only
   spanning edges, so a group of a million near duplicates produces about a million rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm import shingles
from tillgate.llm.arrays import (
    to_binary_array,
    column,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    slices_by_weight,
    rebatch_by_key,
)
from tillgate.llm.shingles import SIGNATURE_SIZE
from tillgate.llm.texts import (
    DOCUMENT_KEY,
    select_keyed_texts,
    get_shuffle_partitions,
    iter_text_blocks,
    text_hash,
)
from tillgate.operators.frames import union_by_name
from tillgate.operators.graph import connected_components
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import top_n_per_group
from tillgate.session import scratch_tables, write_intermediate_table

MaterializeFn = Callable[[DataFrame], DataFrame]

# Tree levels to descend between node size counts. Nearly all pairs reach their leaf within two passes.
_LEVELS_PER_PASS = 4
# A node stops splitting when its pair retention implies a similarity of at least this fraction of the threshold.
_DENSITY_THRESHOLD = 0.9
# Probability that the signature comparison rejects a pair at the threshold.
_FALSE_NEGATIVE_RATE = 1e-6
# A long document uses one unit of bucket capacity per this many shingles.
_DOCUMENT_WEIGHT = 1000
# A group's buckets form a tree with this fan-out. One in _GUEST_ODDS documents is replicated to its parent bucket.
_SHELF_FAN_OUT, _GUEST_ODDS = 8, 16


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity criteria and size limits for near-duplicate detection.

    Documents match if the Jaccard similarity of their ``shingle_size``-word shingle sets is at least ``threshold``.
    ``recall`` is the probability of finding a pair exactly at the threshold whose leaf is eight levels deep; most
    leaves are four deep, and recall is much higher for more similar pairs. ``leaf_size`` and ``shelf_size`` (the bucket
    size) limit how many documents a task compares pairwise. Larger groups are split, never truncated.
    """

    shingle_size: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 250
    shelf_size: int = 500

    def __post_init__(self) -> None:
        if min(self.shingle_size, self.leaf_size, self.shelf_size) < 1:
            raise ValueError("Shingles, leaves and shelves hold at least 1 element.")
        # Below 0.5, the number of paths per document would more than double at every level.
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie from 0.5 to 1, and the recall between 0 and 1."
            )

    def trees(self) -> int:
        """Return the tree count needed for the target recall, modelling shared paths as a branching process."""
        agreement = np.linspace(0, 1, SIGNATURE_SIZE + 1)
        branching_factor = 1 / self.threshold
        miss_prob = np.zeros_like(agreement)
        for _ in range(2 * _LEVELS_PER_PASS):
            branch_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = branch_miss_prob ** math.floor(branching_factor) * (
                1 - branching_factor % 1 * (1 - branch_miss_prob)
            )
        n_trees = 1
        while self._agreement_chances() @ miss_prob**n_trees > 1 - self.recall:
            n_trees += 1
        return n_trees

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature values required of a candidate pair."""
        return int(
            np.searchsorted(self._agreement_chances().cumsum(), _FALSE_NEGATIVE_RATE)
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching signature values for a pair at the threshold."""
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def find_duplicate_groups(
    docs: DataFrame, config: NearDedupConfig | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Text is
    tokenized with :func:`split_words`, and shingles are identified by 64-bit hashes.

    Null or blank text has no shingles and matches nothing. Rows that share an id are treated as one document, using
    the text with the smallest hash. Rows with a null id cannot be matched: they are kept and have no component. Other
    columns are ignored, and empty input returns no rows.
    """
    config = config or NearDedupConfig()
    texts = select_keyed_texts(docs)
    with scratch_tables(docs.sparkSession) as save:
        signatures = save(_compute_signatures(texts, config))
        keyed_docs = top_n_per_group(
            signatures.dropna(subset="doc_id"), ["doc_id"], ["text_hash"], 1
        )
        canonical_ids = (
            keyed_docs.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("twin"))
        )
        keyed_docs = save(
            skew_join(keyed_docs, canonical_ids, "fingerprint", "left").drop(
                "fingerprint", "position"
            )
        )

        unique_docs = keyed_docs.filter(F.col("doc_id") == F.col("twin"))
        clusters = save(
            _build_candidate_clusters(
                _assign_leaf_nodes(unique_docs, config, save), unique_docs, config
            )
        )
        labels = _verify_candidates(
            clusters,
            save(_assign_buckets(clusters, unique_docs, texts, config, save)),
            config,
            save,
        )

        labelled = skew_join(
            keyed_docs, labels.withColumnRenamed("doc_id", "twin"), "twin", "left"
        )
        groups = labelled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("label", "twin", "doc_id").alias("component_id"),
        )
        groups = write_intermediate_table(
            union_by_name(
                [
                    groups,
                    signatures.filter("doc_id IS NULL").select("doc_id", "n_shingles"),
                ]
            )
        )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig | None = None
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from :func:`find_duplicate_groups`, preserving all columns."""
    duplicate_ids = (
        find_duplicate_groups(docs, config).filter(~F.col("kept")).select("doc_id")
    )
    keyed_docs = docs.dropna(subset="doc_id").select(
        "doc_id", F.struct("*").alias("whole")
    )
    first_rows = top_n_per_group(
        keyed_docs, ["doc_id"], [text_hash(F.col("whole.text"))], 1
    )
    return (
        first_rows.join(duplicate_ids, "doc_id", "anti")
        .select("whole.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _compute_signatures(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, counts = shingles.build_shingle_sets(
                block.column("text"), config.shingle_size
            )
            signatures = shingles.compute_minhash_signatures(hashes, counts)
            yield pa.record_batch(
                {
                    **{name: block.column(name) for name in DOCUMENT_KEY},
                    "n_shingles": counts,
                    "fingerprint": _rows_to_binary(
                        shingles.compute_fingerprints(hashes, counts)
                    ),
                    "low_bytes": _rows_to_binary(signatures.astype(np.uint8)),
                    "high_bytes": _rows_to_binary((signatures >> 8).astype(np.uint8)),
                }
            )

    schema = "doc_id long, text_hash long, n_shingles long, fingerprint binary, low_bytes binary, high_bytes binary"
    return texts.mapInArrow(compute_batch_signatures, schema)


def _assign_leaf_nodes(
    unique_docs: DataFrame, config: NearDedupConfig, save: MaterializeFn
) -> DataFrame:
    """Return ``node``, ``doc_id`` and the node's ``size`` for every leaf with at least two documents."""
    signatures = unique_docs.select("doc_id", "low_bytes", "high_bytes")
    tree_ids = F.sequence(F.lit(1), F.lit(config.trees()))
    root_nodes = F.transform(
        tree_ids, lambda tree_id: F.struct(F.xxhash64(tree_id), F.lit(math.inf))
    )
    frontier = signatures.withColumn("nodes", root_nodes)
    leaves = []

    # The squared ratio of node size to ancestor size is the fraction of the ancestor's pairs that the node retains.
    is_dense = (
        F.pow(F.col("size") / F.col("ancestor_size"), 2)
        >= (_DENSITY_THRESHOLD * config.threshold) ** _LEVELS_PER_PASS
    )
    is_leaf = (F.col("size") <= config.leaf_size) | is_dense
    expand_paths = partial(_expand_paths, threshold=config.threshold)
    while True:
        members = frontier.mapInArrow(
            expand_paths, "node long, doc_id long, ancestor_size double"
        )
        sizes = (
            members.groupBy("node")
            .agg(F.count("*").cast("double").alias("size"))
            .filter("size > 1")
        )
        members = save(skew_join(members, sizes, "node"))
        leaves.append(members.filter(is_leaf))
        oversized = members.filter(~is_leaf)
        if oversized.isEmpty():
            return union_by_name(leaves)
        paths = oversized.groupBy("doc_id").agg(
            F.collect_list(F.struct("node", "size")).alias("nodes")
        )
        frontier = save(paths.join(signatures, "doc_id"))


def _expand_paths(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Extend each document's paths by ``_LEVELS_PER_PASS`` levels. A node's hash selects its signature positions."""
    for batch in batches:
        path_counts = batch.column("nodes").value_lengths().to_numpy()
        for chunk in slices_by_weight(path_counts, 1 << 15):
            block, rows = batch[chunk], lengths_to_segment_ids(path_counts[chunk])
            low, high = (
                _to_signature_matrix(block.column(name)).astype(np.uint16)
                for name in ("low_bytes", "high_bytes")
            )
            nodes, sizes = (
                field.to_numpy() for field in block.column("nodes").flatten().flatten()
            )
            signatures = high << 8 | low
            nodes = nodes.view(np.uint64)
            for _ in range(_LEVELS_PER_PASS):
                branch_counts = (1 / threshold + (nodes >> 11) / 2**53).astype(np.int64)
                branch_hashes = mix64(
                    nodes.repeat(branch_counts)
                    + concat_ranges(0, branch_counts).astype(np.uint64)
                )
                rows = rows.repeat(branch_counts)
                sizes = sizes.repeat(branch_counts)
                nodes = mix64(
                    branch_hashes ^ signatures[rows, branch_hashes % SIGNATURE_SIZE]
                )
            ids = column(block, "doc_id")[rows]
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "doc_id": ids, "ancestor_size": sizes}
            )


def _build_candidate_clusters(
    leaves: DataFrame, unique_docs: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return ``cluster`` and ``doc_id``, keeping dense leaves whole and splitting small ones by signature agreement."""
    min_agreement = config.least_agreement()

    def compare_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members in rebatch_by_key(batches, "node"):
            signatures = _to_signature_matrix(members.column("low_bytes"))
            ids = column(members, "doc_id")
            starts, sizes = find_runs(column(members, "node"))
            rows = np.arange(len(ids))
            pair_counts = (starts + sizes).repeat(sizes) - rows - 1
            roots = rows.copy()
            for chunk in slices_by_weight(pair_counts, 1 << 15):
                left = rows[chunk].repeat(pair_counts[chunk])
                right = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
                is_candidate = (signatures[left] == signatures[right]).sum(
                    axis=1, dtype=np.uint8
                ) >= min_agreement
                roots = _union_components(
                    roots, left[is_candidate], right[is_candidate]
                )
            # Derive the cluster id from its members so identical clusters from other trees can be deduplicated.
            cluster_ids = np.zeros(len(ids), np.uint64)
            np.add.at(cluster_ids, roots, mix64(ids.view(np.uint64)))
            has_match = np.bincount(roots)[roots] > 1
            yield pa.record_batch(
                {
                    "cluster": cluster_ids[roots[has_match]].view(np.int64),
                    "doc_id": ids[has_match],
                }
            )

    is_small = F.col("size") <= config.leaf_size
    small_clusters = (
        skew_join(
            leaves.filter(is_small).select("node", "doc_id"),
            unique_docs.select("doc_id", "low_bytes"),
            "doc_id",
        )
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(compare_signatures, "cluster long, doc_id long")
    )
    return small_clusters.distinct().union(
        leaves.filter(~is_small).select("node", "doc_id")
    )


def _assign_buckets(
    clusters: DataFrame,
    unique_docs: DataFrame,
    texts: DataFrame,
    config: NearDedupConfig,
    save: MaterializeFn,
) -> DataFrame:
    """Return clustered documents with ``text``, ``weight``, bucket (``shelf``) and, if replicated, parent (``host``).

    Documents are grouped by the smallest id in any of their clusters (``home``), then split into buckets as needed.
    """
    min_ids = clusters.groupBy("cluster").agg(F.min("doc_id").alias("home"))
    doc_groups = (
        skew_join(clusters, min_ids, "cluster")
        .groupBy("doc_id")
        .agg(F.min("home").alias("home"))
    )
    weight = (
        F.greatest(F.col("n_shingles") / _DOCUMENT_WEIGHT, F.lit(1))
        .cast("long")
        .alias("weight")
    )
    doc_groups = save(
        doc_groups.join(unique_docs.select(*DOCUMENT_KEY, weight), "doc_id")
    )

    bucket_counts = doc_groups.groupBy("home").agg(
        F.ceil(F.sum("weight") / config.shelf_size).alias("shelves")
    )
    bucket_index = F.pmod(F.xxhash64("doc_id"), "shelves")
    is_replicated = (bucket_index > 0) & (F.pmod("text_hash", F.lit(_GUEST_ODDS)) == 0)
    assignments = skew_join(doc_groups, bucket_counts, "home").select(
        *DOCUMENT_KEY,
        "weight",
        F.xxhash64("home", bucket_index).alias("shelf"),
        F.when(
            is_replicated, F.xxhash64("home", F.floor(bucket_index / _SHELF_FAN_OUT))
        ).alias("host"),
    )
    return skew_join(texts, assignments, DOCUMENT_KEY).distinct()


def _verify_candidates(
    clusters: DataFrame,
    bucketed: DataFrame,
    config: NearDedupConfig,
    save: MaterializeFn,
) -> DataFrame:
    """Return each bucketed document's ``doc_id`` and ``label``, the smallest id reachable through verified edges."""
    assigned_cells = F.explode(F.array_compact(F.array("shelf", "host"))).alias("cell")
    cells = bucketed.select(assigned_cells, F.col("doc_id").alias("label"), "text")
    labelled = save(
        _merge_labels(
            bucketed.withColumn("label", F.col("doc_id")),
            _find_similarity_edges(cells, config),
        )
    )

    pending = save(
        _find_pending_buckets(
            skew_join(
                clusters,
                labelled.select("doc_id", "shelf", "label", "weight"),
                "doc_id",
            ),
            save,
        )
    )
    if pending.isEmpty():
        return labelled.select("doc_id", "label")
    # Batch the documents that probe each bucket so no cell exceeds twice the bucket size.
    batch_counts = pending.groupBy("shelf").agg(
        F.ceil(F.sum("weight") / config.shelf_size).alias("turns")
    )
    probe_docs = skew_join(
        skew_join(pending, batch_counts, "shelf"),
        labelled.select("doc_id", "label", "text"),
        "doc_id",
    )
    batched_docs = union_by_name(
        [
            probe_docs.withColumn(
                "turn", F.pmod(F.xxhash64("doc_id", "shelf"), "turns")
            ),
            skew_join(labelled, batch_counts, "shelf").withColumn(
                "turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
            ),
        ]
    )
    cells = batched_docs.select(
        F.xxhash64("shelf", "turn").alias("cell"), "label", "text"
    )
    return _merge_labels(
        labelled.select("doc_id", "label"), _find_similarity_edges(cells, config)
    )


def _find_pending_buckets(members: DataFrame, save: MaterializeFn) -> DataFrame:
    """Return the buckets each document must still probe: those of every cluster whose most common label it lacks."""
    label_counts = save(members.groupBy("cluster", "shelf", "label").count())
    is_unresolved = (F.min("shelf") != F.max("shelf")) & (
        F.min("label") != F.max("label")
    )
    dominant_labels = label_counts.groupBy("cluster").agg(
        F.when(is_unresolved, F.max(F.struct("count", "label"))["label"]).alias("main")
    )
    unmatched = skew_join(members, dominant_labels.dropna(), "cluster").filter(
        F.col("label") != F.col("main")
    )
    return (
        skew_join(
            unmatched.withColumnRenamed("shelf", "own"),
            label_counts.select("cluster", "shelf").distinct(),
            "cluster",
        )
        .filter(F.col("shelf") != F.col("own"))
        .select("doc_id", "weight", "shelf")
        .distinct()
    )


def _find_similarity_edges(cells: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compare full shingle sets pairwise in each cell, and link each label to the smallest in its component."""
    threshold = Fraction(config.threshold).limit_denominator(10**6)

    def compare_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members in rebatch_by_key(iter_text_blocks(batches), "cell"):
            hashes, counts = shingles.build_shingle_sets(
                members.column("text"), config.shingle_size
            )
            offsets = lengths_to_offsets(counts)
            labels = column(members, "label")
            roots = np.arange(len(labels))
            for start, size in zip(*find_runs(column(members, "cell")), strict=True):
                cell = slice(start, start + size)
                intersection = shingles.count_pairwise_intersections(
                    hashes[offsets[cell.start] : offsets[cell.stop]], counts[cell]
                )
                union = counts[cell, None] + counts[cell] - intersection
                is_match = (
                    threshold.denominator * intersection >= threshold.numerator * union
                )
                roots[cell] = start + _union_components(
                    np.arange(size), *is_match.nonzero()
                )
            is_relabelled = labels != labels[roots]
            yield pa.record_batch(
                {"label": labels[is_relabelled], "least": labels[roots[is_relabelled]]}
            )

    sorted_cells = cells.repartition(
        get_shuffle_partitions(cells), "cell"
    ).sortWithinPartitions("cell", "label")
    return sorted_cells.mapInArrow(compare_shingle_sets, "label long, least long")


def _merge_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(edges).withColumnRenamed("node", "label")
    return (
        skew_join(df, roots, "label", "left")
        .withColumn("label", F.coalesce("root", "label"))
        .drop("root")
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left`` and ``right`` pair, and return the smallest member of each element's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.view(np.uint8).ravel(), np.full(len(matrix), matrix[0].nbytes)
    )


def _to_signature_matrix(values: pa.Array) -> np.ndarray:
    return flatten_bytes(values)[0].reshape(len(values), SIGNATURE_SIZE)
