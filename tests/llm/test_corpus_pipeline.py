from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows, collect_rows
from tillgate.session import create_local_dataframe, write_intermediate_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "subscribe to our newsletter"
ITEM = generate_text(500, 30)
CLEAN_DOCS = {n: generate_text(n, 1 + 3 * n) for n in range(100)}
# Synthetic low-quality, duplicate and contaminated documents.
LOW_QUALITY_DOCS = {
    n: generate_text(n, 80).replace(" ", "$$$ ") for n in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[90], 201: replace_random_words(CLEAN_DOCS[91], 1, 0)}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 40)} {ITEM}"}


def write_tables(spark, sf_dir, doc_rows, label_rows, benchmark_rows):
    with_colliding_columns(
        create_local_dataframe(spark, doc_rows, SCHEMA)
    ).write.parquet(f"{sf_dir}/documents.parquet")
    create_local_dataframe(spark, label_rows, "doc_id long, quality int").write.parquet(
        f"{sf_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    ).write.parquet(f"{sf_dir}/benchmark.parquet")
    return str(sf_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the stages in order and return the input documents and each stage's output, keyed by name."""
    texts = {
        n: f"{text}\n{FOOTER}" if n % 4 == 3 else text for n, text in CLEAN_DOCS.items()
    }
    texts |= LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | {401: FOOTER}
    rows = [(n, text, "en", f"source{n % 2}", len(text)) for n, text in texts.items()]
    rows += [(n, text, None, None, None) for n, text in make_edge_case_rows()]
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS))
        for n in (*range(0, 130, 3), *range(9000, 9007), 401)
    ]
    sf_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, ITEM)]
    )

    stage_outputs = {
        "documents": (docs := spark.read.parquet(f"{sf_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = write_intermediate_table(
            stage(spark, docs, sf_dir)
        )
    return stage_outputs


def ids(docs):
    return {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}


def test_every_stage_preserves_schema(outputs):
    assert all(docs.dtypes == outputs["documents"].dtypes for docs in outputs.values())


@pytest.mark.parametrize(
    ("before", "after", "planted"),
    [
        ("documents", "quality", LOW_QUALITY_DOCS),
        ("quality", "line_dedup", [401]),
        ("line_dedup", "near_dedup", [*DUPLICATE_DOCS, 9004]),
        ("near_dedup", "decontamination", CONTAMINATED_DOCS),
    ],
)
def test_each_filter_drops_exactly_the_expected_documents(
    outputs, before, after, planted
):
    assert ids(outputs[before]) - ids(outputs[after]) == set(planted)


def test_removes_footer_and_updates_n_chars(outputs):
    cleaned_df = (
        outputs["line_dedup"]
        .filter("doc_id BETWEEN 0 AND 99")
        .select("doc_id", "text", "n_chars")
    )
    assert_rows(cleaned_df, [(n, text, len(text)) for n, text in CLEAN_DOCS.items()])


def test_mixing_returns_nonempty_proper_subset(outputs):
    assert set() < ids(outputs["mixing"]) < ids(outputs["decontamination"])


def test_empty_inputs(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
