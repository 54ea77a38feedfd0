"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained rows with the same columns as its input.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables.

Inputs may contain duplicate rows and nulls in any column. Extra columns pass through, and empty input produces empty
output. See each operator's docstring for how it handles these cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.llm import boilerplate, decontamination, near_duplicates, quality_ranker
from tillgate.llm.queries import read_table, sample_with_temperature, training_labels
from tillgate.llm.texts import unique_column_name, exclude_documents
from tillgate.session import build_session, scratch_tables, write_intermediate_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Keep all documents if either label class is missing."""
    scored_df = quality_ranker.classify(docs, training_labels(spark, sf_dir))
    return exclude_documents(docs, scored_df.filter(~F.col("accepted")))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines, drop documents left blank as a result, and update ``n_chars``."""
    dropped_count_col = unique_column_name(docs, "n_dropped")
    is_unchanged = F.col(dropped_count_col) == 0
    # Deduplication runs later, so a few duplicate documents in a small source must not be mistaken for boilerplate.
    return (
        boilerplate.drop_boilerplate(
            docs, "source", min_pages=5, count_as=dropped_count_col
        )
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop(dropped_count_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.NearDedupConfig(shingle_size=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs,
        write_intermediate_table(
            decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return exclude_documents(
        docs, sample_with_temperature(docs).filter(~F.col("sampled"))
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_intermediate_table(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new Parquet folder for the documents of the mix"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
