from __future__ import annotations

from itertools import combinations

from tests.llm.corpora import (
    documents,
    replace_random_words,
    load_fixture_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows, data_dir, collect_rows
from tillgate.llm import queries
from tillgate.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)


def brute_force_duplicate_groups(rows, size):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
            if words
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for id_a, id_b in combinations(shingles, 2):
        intersection_size = len(shingles[id_a] & shingles[id_b])
        if intersection_size and 100 * intersection_size >= 80 * (
            len(shingles[id_a]) + len(shingles[id_b]) - intersection_size
        ):
            min_label, max_label = sorted((component_ids[id_a], component_ids[id_b]))
            if min_label != max_label:
                component_ids = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in component_ids.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in component_ids.items()
    ]


def test_groups_exceeding_leaf_and_shelf_size_match_brute_force(spark):
    base_text = generate_text(1, 100)
    footer = generate_text(2, 60)
    edit_chain = [generate_text(3, 100)]
    for seed in range(40):
        edit_chain.append(replace_random_words(edit_chain[-1], 4, seed))
    texts = [
        *(replace_random_words(base_text, seed % 8, seed) for seed in range(7, 200)),
        *(f"{generate_text(seed, 25)} {footer}" for seed in range(200, 260)),
        *edit_chain,
    ]
    rows = list(enumerate(texts))
    groups_df = find_duplicate_groups(
        documents(spark, rows),
        NearDedupConfig(shingle_size=2, leaf_size=20, shelf_size=12),
    )
    assert_rows(groups_df, brute_force_duplicate_groups(rows, 2))


def test_matches_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair_id in range(1500):
        words = [f"p{pair_id}w{n}" for n in range(100)]
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 80 if pair_id < 1000 else 79])),
        ]
    groups_df = find_duplicate_groups(
        documents(spark, rows), NearDedupConfig(shingle_size=1)
    )
    duplicates = collect_rows(
        groups_df.filter("NOT kept").select("doc_id", "component_id")
    )
    assert all(
        doc_id < 2000 and component_id == doc_id - 1
        for doc_id, component_id in duplicates
    )
    assert len(duplicates) >= 999


def test_higher_recall_requires_more_trees():
    assert (
        1
        == NearDedupConfig(threshold=1).trees()
        < NearDedupConfig(recall=0.9).trees()
        < NearDedupConfig(recall=0.999).trees()
    )


def test_deduplicates_edge_cases_to_one_row_per_group(spark):
    docs = documents(spark, make_edge_case_rows(0))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    # Rows with no words or a null ID are all retained; "ONE" is a duplicate of "One".
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (0, 1, 2, 3, 5, 6, None, None, -5, -6)],
    )


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()


def test_fixture_documents_match_brute_force(spark):
    expected = brute_force_duplicate_groups(
        load_fixture_rows("documents", "doc_id", "text"), 2
    )
    assert_rows(queries.near_duplicate_groups(spark, data_dir("sf0.001")), expected)
