"""Synthetic contact generation and defect injection for verifying data quality checks.

Every random choice is a hash of the seed and the row, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.functions.numbers import deterministic_uniform

# Defaults for the seed, the fraction of emails with the @ removed, and the number of duplicated rows.
SEED = 42
EMAIL_CORRUPTION_RATE = 0.05
DUPLICATE_ROW_COUNT = 10

_SYLLABLES = "ba be bri ca da del do fa fi ga jo la lin lu ma mi na no pa ra ren ri sa so ta ti va vel zu".split()
_CITY_ENDINGS = ("burg", "field", "ford", "haven", "mouth", "port", "ton", "ville")
# Use reserved example domains so generated addresses cannot reach real recipients.
_DOMAINS = ("example.com", "example.net", "example.org")


def generate_contacts(
    spark: SparkSession, num_rows: int, seed: int = SEED
) -> DataFrame:
    """Generate ``num_rows`` valid contacts, each with a unique UUID and a 1-based ``row_no``."""
    row_no = F.col("id")

    def random_choice(options: Sequence[str], salt: str) -> Column:
        index = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), row_no), F.lit(len(options))
        )
        return F.get(F.split(F.lit(" ".join(options)), " "), index.cast("int"))

    def generate_word(
        salt: str, num_syllables: int, case_fn: Callable[[str], str] = str.title
    ) -> Column:
        first_syllable = random_choice(
            [case_fn(syllable) for syllable in _SYLLABLES], salt
        )
        return F.concat(
            first_syllable,
            *(random_choice(_SYLLABLES, f"{salt}{i}") for i in range(1, num_syllables)),
        )

    digest = F.md5(F.concat_ws(":", F.lit(seed), row_no))
    uuid = F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
    local_part = F.concat_ws(
        ".", generate_word("given", 2, str.lower), generate_word("family", 3, str.lower)
    )
    return spark.range(1, num_rows + 1).select(
        row_no.alias("row_no"),
        uuid.alias("customer_id"),
        F.concat_ws(" ", generate_word("given", 2), generate_word("family", 3)).alias(
            "name"
        ),
        F.concat(
            local_part,
            row_no.cast("string"),
            F.lit("@"),
            random_choice(_DOMAINS, "domain"),
        ).alias("email"),
        F.concat(
            generate_word("city", 2), random_choice(_CITY_ENDINGS, "ending")
        ).alias("city"),
    )


def corrupt_emails(
    df: DataFrame, seed: int = SEED, rate: float = EMAIL_CORRUPTION_RATE
) -> DataFrame:
    """Remove every ``@`` from a fraction of the emails containing one, and add ``original_email`` and ``corrupted``."""
    email = F.col("email")
    should_corrupt = (
        email.isNotNull()
        & email.contains("@")
        & (deterministic_uniform(seed, *df.columns) < rate)
    )
    return df.withColumns(
        {
            "original_email": email,
            "email": F.when(
                should_corrupt, F.replace(email, F.lit("@"), F.lit(""))
            ).otherwise(email),
            "corrupted": should_corrupt,
        }
    )


def repeat_first_rows(
    df: DataFrame, order_by: Sequence[str], num_rows: int = DUPLICATE_ROW_COUNT
) -> DataFrame:
    """Append duplicates of the first ``num_rows`` rows, flagged ``is_copy``, if ``df`` has more rows than that."""
    has_enough_rows = df.limit(num_rows + 1).agg(F.count("*") > num_rows).scalar()
    duplicates = df.orderBy(*order_by).limit(num_rows).filter(has_enough_rows)
    return df.withColumn("is_copy", F.lit(False)).union(
        duplicates.withColumn("is_copy", F.lit(True))
    )


def generate_dirty_contacts(
    spark: SparkSession, num_rows: int, seed: int = SEED
) -> DataFrame:
    """Generate contacts with some corrupted emails, then append duplicates of the first rows."""
    valid_contacts = generate_contacts(spark, num_rows, seed)
    contacts = corrupt_emails(valid_contacts, seed).select(*valid_contacts.columns)
    if num_rows <= DUPLICATE_ROW_COUNT:
        return contacts
    row_no = F.col("row_no")
    return contacts.union(
        contacts.filter(row_no <= DUPLICATE_ROW_COUNT).withColumn(
            "row_no", row_no + num_rows
        )
    )
