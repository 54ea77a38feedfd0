"""Fuzzy matching and entity resolution for city spellings and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.functions.text import lower_and_trim, fold_spelling, is_valid_email
from tillgate.operators.graph import connected_components
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import top_n_per_group
from tillgate.operators.similarity import find_similar_texts
from tillgate.session import materialize


def build_city_mapping(customers: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent spelling with the same state and ``city_key``."""
    city_keys = ["customer_state", "city_key"]
    # Aggregate first so that normalization runs per spelling rather than per customer.
    spelling_counts = materialize(
        customers.filter(F.col("customer_city").isNotNull())
        .groupBy("customer_state", "customer_city")
        .agg(F.count("*").alias("customers"))
        .withColumn("city_key", fold_spelling(F.col("customer_city")))
    )
    top_spellings = top_n_per_group(
        spelling_counts, city_keys, [F.desc("customers"), "customer_city"], 1
    )
    canonical_cities = top_spellings.select(
        *city_keys, F.col("customer_city").alias("standard_city")
    )
    return skew_join(spelling_counts, canonical_cities, city_keys, nulls_match=True)


def find_near_duplicate_contacts(
    contacts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return all ID pairs in the same city whose names are within ``max_distance`` edits, ignoring case."""
    normalized_contacts = materialize(
        contacts.select(
            "customer_id", "city", lower_and_trim(F.col("name")).alias("name")
        )
        .dropna()
        .filter(F.col("name") != "")
        .distinct()
    )
    duplicate_names = (
        normalized_contacts.groupBy("city", "name").count().filter(F.col("count") > 1)
    )
    matching_names = find_similar_texts(
        normalized_contacts, ["city"], "name", max_distance
    ).union(duplicate_names.select("city", "name", "name", F.lit(0)))
    # Match names before joining IDs to avoid generating ID pairs for names that do not match.
    pairs = skew_join(
        normalized_contacts.toDF("first", "city", "text_a"),
        matching_names,
        ["city", "text_a"],
    )
    pairs = skew_join(
        pairs, normalized_contacts.toDF("second", "city", "text_b"), ["city", "text_b"]
    )
    return (
        pairs.filter(F.col("first") != F.col("second"))
        .groupBy(
            F.least("first", "second").alias("id_a"),
            F.greatest("first", "second").alias("id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def resolve_identities(contacts: DataFrame, max_ids_per_email: int = 5) -> DataFrame:
    """Cluster contact IDs that are linked, directly or transitively, by shared valid emails.

    An email shared by more than ``max_ids_per_email`` IDs is treated as a placeholder and ignored.
    """
    contacts_with_id = contacts.filter(F.col("customer_id").isNotNull())
    contact_emails = contacts_with_id.select(
        "customer_id", lower_and_trim(F.col("email")).alias("email")
    )
    contact_emails = contact_emails.filter(is_valid_email(F.col("email"))).distinct()
    # Linking each ID to the minimum ID for its email connects the group with one edge per ID.
    shared_emails = (
        contact_emails.groupBy("email")
        .agg(F.min("customer_id").alias("least_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, max_ids_per_email))
    )
    components = connected_components(
        skew_join(contact_emails, shared_emails, "email").select(
            "customer_id", "least_holder"
        )
    )

    cluster_sizes = components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = skew_join(components, cluster_sizes, "root").union(
        cluster_sizes.select("root", "root", "size")
    )
    customer_ids = contacts_with_id.select("customer_id").distinct()
    return customer_ids.join(
        members.toDF("customer_id", "root", "size"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("root", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
