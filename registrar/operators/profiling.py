"""Profiling of the raw CSV feed against itself and the stored directory.

These jobs turn the questions an analyst asks of a new feed (what values
occur, how well formatted are they, how do the ids relate to what is stored)
into queries, so the findings are computed rather than written down by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.functions.fields import HOUSE_NUMBER, well_formed_id
from registrar.operators.joins import attach_row
from registrar.operators.validation import feed_base

COMPARED_FIELDS = ("name", "category", "city", "address", "rating", "reviews_count", "site", "phone")


def _unpivot(raw_feed: DataFrame) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in rules.FEED_COLUMNS]
    )
    return raw_feed.select(F.inline(pairs))


def feed_value_frequencies(raw_feed: DataFrame) -> DataFrame:
    """How often each raw value (NULL included) occurs in each of the nine fields."""
    return _unpivot(raw_feed).groupBy("field", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))


def feed_distinct_values_approx(raw_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct raw values per field (HyperLogLog++), exact NULL counts."""
    return (
        _unpivot(raw_feed)
        .groupBy("field")
        .agg(
            F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"),
            F.count_if(F.col("value").isNull()).cast("long").alias("n_null"),
        )
    )


def feed_format_conformance(cleaned_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per feed file and check: records checked and records passing.

    ID_FORMAT: well-formed cleaned id. ADDRESS_HOUSE: the address names a
    house number. PHONE_DIGITS: eleven digits. SITE_URL: the site survives
    cleaning. Files with no checked record report zeros.
    """
    checks = F.array(
        F.struct(
            F.lit("ID_FORMAT").alias("check"),
            F.col("id").isNotNull().alias("checked"),
            well_formed_id(F.col("id")).alias("passed"),
        ),
        F.struct(
            F.lit("ADDRESS_HOUSE").alias("check"),
            F.col("address").isNotNull().alias("checked"),
            F.coalesce(F.col("address").rlike(HOUSE_NUMBER), F.lit(False)).alias("passed"),
        ),
        F.struct(
            F.lit("PHONE_DIGITS").alias("check"),
            F.col("phone").isNotNull().alias("checked"),
            F.coalesce(F.length("phone_norm") == 11, F.lit(False)).alias("passed"),
        ),
        F.struct(
            F.lit("SITE_URL").alias("check"),
            F.col("site_candidate").isNotNull().alias("checked"),
            F.col("site").isNotNull().alias("passed"),
        ),
    )
    rows = cleaned_feed.select("source_file", F.inline(checks)).filter("checked")
    counts = rows.groupBy("source_file", "check").agg(
        F.count(F.lit(1)).alias("n_checked"), F.count_if("passed").alias("n_pass")
    )
    names = F.array(*[F.lit(c) for c in ("ID_FORMAT", "ADDRESS_HOUSE", "PHONE_DIGITS", "SITE_URL")])
    grid = feed_files.select(F.col("file_name").alias("source_file"), F.explode(names).alias("check"))
    out = grid.join(counts, ["source_file", "check"], "left")
    return out.select(
        "source_file",
        "check",
        F.coalesce(F.col("n_checked"), F.lit(0)).cast("long").alias("n_checked"),
        F.coalesce(F.col("n_pass"), F.lit(0)).cast("long").alias("n_pass"),
    )


def feed_id_ranges(cleaned_feed: DataFrame, feed_files: DataFrame, directory: DataFrame) -> DataFrame:
    """Per feed file: range and count of well-formed ids, and how many are stored."""
    base = feed_base(directory).filter(well_formed_id(F.col("id"))).select("id")
    base_ids = base.distinct().withColumn("in_base", F.lit(True))
    base_range = base.agg(F.min("id").alias("base_min_id"), F.max("id").alias("base_max_id"))
    ids = cleaned_feed.filter(well_formed_id(F.col("id"))).select("source_file", "id")
    per_file = ids.groupBy("source_file").agg(
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count(F.lit(1)).alias("n_ids"),
    )
    distinct_ids = ids.distinct().join(base_ids, "id", "left")
    per_file_distinct = distinct_ids.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.count("in_base").alias("n_in_base")
    )
    files = feed_files.select(F.col("file_name").alias("source_file"))
    out = (
        files.join(per_file, "source_file", "left")
        .join(per_file_distinct, "source_file", "left")
    )
    out = attach_row(out, base_range)
    return out.select(
        "source_file",
        "min_id",
        "max_id",
        F.coalesce(F.col("n_ids"), F.lit(0)).cast("long").alias("n_ids"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce(F.col("n_in_base"), F.lit(0)).cast("long").alias("n_in_base"),
        "base_min_id",
        "base_max_id",
    )


def feed_base_overlap(cleaned_feed: DataFrame, directory: DataFrame, full: DataFrame) -> DataFrame:
    """For feed records whose id is stored by another source: which fields differ.

    Two NULLs are equal; NULL and a value differ; text compares exactly.
    Invalid ratings or review counts compare as NULL.
    """
    base_ids = feed_base(directory).select("id").distinct()
    stored = full.join(base_ids, "id", "left_semi").select(
        "id", *[F.col(f).alias("stored_" + f) for f in COMPARED_FIELDS]
    )
    records = cleaned_feed.select("source_file", "row_number", "id", *COMPARED_FIELDS)
    joined = records.join(stored, "id")
    differing = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f).eqNullSafe(F.col("stored_" + f)), F.lit(f))
                for f in COMPARED_FIELDS
            ]
        )
    )
    return joined.select(
        "source_file",
        "row_number",
        F.col("id").alias("external_id"),
        (F.size(differing) == 0).alias("identical"),
        differing.alias("differing"),
    )
