"""Impute a customer's state from their zip prefix and city.

Customers with a valid state are counted by several location features: city, zip prefix and its leading digits.
Each location gets the state of its highest-confidence feature, so an unseen or malformed prefix falls back to a
shorter one, and the prefix takes precedence over a city name that occurs in several states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.functions.text import lower_and_trim
from tillgate.operators.joins import skew_join
from tillgate.session import materialize

_LOCATION_COLUMNS = ["customer_zip_code_prefix", "customer_city"]
_ZIP_DIGITS = 5
_FALLBACK_FEATURE = "anywhere"


def fit_state_lookup(labelled: DataFrame) -> DataFrame:
    """Return the most frequent ``state`` and its ``confidence`` per location feature (``clue``) in ``labelled``."""
    state_counts = (
        labelled.withColumn("clue", F.explode(_location_features()))
        .groupBy("clue", "customer_state")
        .count()
    )
    # Add one to the denominator so that a feature seen only once cannot outrank a well-supported one.
    confidence = F.when(F.col("clue") == _FALLBACK_FEATURE, 0.0).otherwise(
        F.max("count") / (F.sum("count") + 1)
    )
    return materialize(
        state_counts.groupBy("clue").agg(
            F.max_by("customer_state", F.struct("count", "customer_state")).alias(
                "state"
            ),
            confidence.alias("confidence"),
        )
    )


def with_predicted_state(customers: DataFrame, state_lookup: DataFrame) -> DataFrame:
    """Add ``predicted_state``, which is null only if :func:`fit_state_lookup` had no training data."""
    locations = (
        customers.select(*_LOCATION_COLUMNS)
        .distinct()
        .withColumn("clue", F.explode(_location_features()))
    )
    predictions = (
        skew_join(locations, state_lookup, "clue")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.max_by("state", F.struct("confidence", "clue")).alias("predicted_state"))
    )
    return skew_join(
        customers, predictions, _LOCATION_COLUMNS, "left", nulls_match=True
    )


def _location_features() -> Column:
    # Restore leading zeros lost in a numeric cast, and drop the suffix after the dash in a full zip code.
    digits = F.lpad(
        F.regexp_substr("customer_zip_code_prefix", F.lit("[0-9]+")), _ZIP_DIGITS, "0"
    )
    zip_prefixes = (
        F.concat(F.lit("zip:"), F.left(digits, F.lit(length)))
        for length in (2, 3, _ZIP_DIGITS)
    )
    city = F.concat(
        F.lit("city:"), F.nullif(lower_and_trim(F.col("customer_city")), F.lit(""))
    )
    return F.array_compact(F.array(F.lit(_FALLBACK_FEATURE), city, *zip_prefixes))
