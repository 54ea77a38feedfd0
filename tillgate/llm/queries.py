"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``. Where an operator returns
texts or spans, the queries report counts and digests, which are small enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.llm import (
    boilerplate,
    chat,
    decontamination,
    mixing,
    near_duplicates,
    ngram_scores,
    pii,
    quality_ranker,
    repeated_spans,
    vector_search,
)
from tillgate.llm.pii_examples import generate_synthetic_examples
from tillgate.llm.pii_patterns import PATTERN_KINDS
from tillgate.llm.texts import DOCUMENT_KEY, text_hash
from tillgate.operators.frames import union_by_name
from tillgate.session import write_intermediate_table

# Keywords used to infer a topic for documents that have none.
TOPICS = {
    "legal": ("license", "copyright", "rights reserved"),
    "code": (" = ", "function(", "import "),
    "contact": ("@", "phone", "contact us"),
}
# Target weights are token counts raised to these exponents, which upweights small sources, languages and topics.
MIXING_EXPONENTS = {"topic": 0.9, "lang": 0.7, "source": 0.7}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_documents(docs, leaks)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and drop boilerplate lines repeated across its host."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        boilerplate.extract_host(F.col("url")).alias("host"),
        boilerplate.extract_visible_text(F.col("html")).alias("text"),
    )
    # Materialise the text because it is read twice and costs more to extract than to store.
    return boilerplate.drop_boilerplate(write_intermediate_table(pages))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return ngram_scores.score_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing all duplicated substrings of at least 200 bytes."""
    return repeated_spans.remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles and a 0.8 similarity threshold."""
    config = near_duplicates.NearDedupConfig(shingle_size=2, threshold=0.8)
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner product neighbours of every 50th embedding, with vectors quantised to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id",
        vector_search.quantize_embedding(F.col("embedding"), 256).alias("vector"),
    )
    return vector_search.top_k(
        vector_search.build_approximation_file(vectors),
        vectors.filter(F.col("vec_id") % 50 == 0),
        5,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.find_personal_data(
        docs,
        pii.train_tagger(write_intermediate_table(generate_synthetic_examples(docs))),
    )
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then count and hash the turns and trainable text parsed back from them."""
    parsed = F.when(F.col("is_last"), chat.parse_turns(F.col("text")))
    transcript = F.transform(
        "parsed",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    replies = F.array_join(
        F.sort_array(F.collect_list(F.struct("n_turns", "reply")))["reply"], ""
    )
    parsed_examples = (
        chat.expand_conversations(turns, keep_unanswered=True)
        .withColumn("parsed", parsed)
        .withColumn("reply", chat.extract_trainable_text())
    )
    # Aggregate long conversations separately so that only their replies are shuffled a second time.
    return union_by_name(
        parsed_examples.filter(F.col("is_long") == is_long)
        .groupBy("conv_id")
        .agg(
            F.max(F.array_size("parsed")).cast("long").alias("n_turns"),
            F.max(F.sha2(F.array_join(transcript, ""), 256)).alias("turns_sha256"),
            F.sum(F.length("reply")).alias("loss_chars"),
            F.sha2(replies, 256).alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        for is_long in (False, True)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1 with a model trained without the held-out labels."""
    scored = quality_ranker.classify(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )


def sample_with_temperature(docs: DataFrame) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions. Text is scanned once."""
    doc_metadata = write_intermediate_table(
        docs.select(
            "doc_id",
            text_hash(F.col("text")).alias("text_hash"),
            "source",
            "lang",
            mixing.classify_topic_by_keywords(F.col("text"), TOPICS).alias("topic"),
            mixing.word_count(F.col("text")).alias("n_tokens"),
        )
    )
    targets = {
        dim: mixing.build_temperature_target(doc_metadata, dim, exponent)
        for dim, exponent in MIXING_EXPONENTS.items()
    }
    return mixing.sample_mixture(
        doc_metadata, targets, token_share=0.5, key=DOCUMENT_KEY
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability for the training mix and whether it was sampled."""
    return sample_with_temperature(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )
