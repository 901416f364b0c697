"""Cleaning jobs: every raw record gets cleaned values plus the fixes made.

``clean_records`` runs all field rules in one narrow pass (two small
broadcast lookups into the city alias table, no shuffle of the records). The
per-field jobs below are projections of its output, so a cleaning rule is
written once and every consumer sees the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.functions import fields as fx
from registrar.functions.text import (
    FIXES_TYPE,
    clean_text_fields,
    concat_fixes_sql,
    fix_sql,
    fixes_when_sql,
    literal,
    trim_whitespace,
    with_sql,
)
from registrar.operators.joins import broadcast_if_small
from registrar.sources import feeds, pages

RAW_FIELDS = rules.FEED_COLUMNS
TEXT_FIELDS = ("id", "name", "category", "address")
# Order of fields in the fix journal.
JOURNAL_FIELD_ORDER = ("id", "name", "city", "category", "address", "rating", "site", "phone")
# The fix array each field's fixes are collected in while cleaning.
JOURNAL_FIXES = {
    "id": "text_id_fixes",
    "name": "text_name_fixes",
    "city": "city_fixes",
    "category": "text_category_fixes",
    "address": "text_address_fixes",
    "rating": "rating_fixes",
    "site": "site_fixes",
    "phone": "phone_fixes",
}


def all_raw_records(page_files: DataFrame, feed_files: DataFrame) -> DataFrame:
    """JSON page items and CSV feed records in one frame, keyed by file and row."""
    json_rows = pages.read_json_pages(page_files)
    csv_rows = feeds.read_csv_feed(feed_files).withColumn("reviews_is_number", F.lit(False))
    return json_rows.unionByName(csv_rows)


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One canonical city per alias key, small enough to broadcast."""
    return aliases.groupBy("alias_key").agg(F.min("city").alias("canonical"))


def clean_records(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean every field of raw records and stage the results as columns.

    Input: source_file, row_number, the nine raw fields as text, raw, and
    optionally reviews_is_number, all_blank and origin (anything to carry along).
    Output keeps those (raw
    fields renamed ``raw_<field>``) and adds cleaned id, name, category,
    address, city, rating, reviews_count, site, phone, phone_norm, dedup_key,
    rating_error, reviews_error, site_warning, phone_warning, shifted
    (category holds a known city while city is empty), and ``fixes``: every
    fix in journal field order. Each stage is one projection written as SQL
    text; the only other operators are two broadcast lookups of the alias table.
    """
    keep = [c for c in ("reviews_is_number", "all_blank", "origin") if c in raw.columns]
    df = raw.select(
        "source_file",
        "row_number",
        "raw",
        *[F.col(f).alias("raw_" + f) for f in RAW_FIELDS],
        *keep,
    )
    df = clean_text_fields(
        df, {f: "raw_" + f for f in TEXT_FIELDS + ("city", "site", "phone")}, prefix="text_"
    )

    # City: address-like values are dropped, known spellings canonicalised.
    df = with_sql(df, {"city_is_address": fx.looks_like_address_sql("text_city")})
    df = with_sql(
        df,
        {
            "__city_key": f"CASE WHEN NOT city_is_address THEN {fx.fold_city_key_sql('text_city')} END",
            "__cat_key": fx.fold_city_key_sql("text_category"),
        },
    )
    lookup = broadcast_if_small(alias_lookup(aliases))
    df = df.join(
        lookup.withColumnRenamed("alias_key", "__city_key"), "__city_key", "left"
    ).join(
        lookup.select(F.col("alias_key").alias("__cat_key"), F.lit(True).alias("__cat_is_city")),
        "__cat_key",
        "left",
    )
    df = fx.parse_rating_columns(df, "raw_rating", "rating")
    reviews, reviews_error = fx.review_count_sql("raw_reviews_count")
    df = with_sql(
        df,
        {
            "site_placeholder": f"(text_site IS NOT NULL AND {fx.is_placeholder_sql('text_site')})",
            "phone_placeholder": f"(text_phone IS NOT NULL AND {fx.is_placeholder_sql('text_phone')})",
        },
    )
    df = with_sql(
        df, {"site_candidate": f"CASE WHEN NOT site_placeholder THEN {fx.scheme_repaired_sql('text_site')} END"}
    )
    df = with_sql(df, {"__site_valid": fx.is_site_sql("site_candidate")})
    null = "NULL"
    df = with_sql(
        df,
        {
            "category_is_city": "coalesce(__cat_is_city, false)",
            "city": (
                "CASE WHEN text_city IS NULL OR city_is_address THEN NULL "
                "WHEN canonical IS NOT NULL THEN canonical ELSE text_city END"
            ),
            "city_fixes": concat_fixes_sql(
                "text_city_fixes",
                fixes_when_sql(
                    (
                        "NOT city_is_address AND canonical IS NOT NULL AND canonical != text_city",
                        fix_sql("city", rules.CITY_CANONICALIZED, "text_city", "canonical"),
                    )
                ),
            ),
            "reviews_count": reviews,
            "reviews_error": reviews_error,
            "site": "CASE WHEN __site_valid THEN site_candidate END",
            "site_warning": (
                f"CASE WHEN site_candidate IS NOT NULL AND NOT __site_valid "
                f"THEN {literal(rules.INVALID_SITE)} END"
            ),
            "site_fixes": concat_fixes_sql(
                "text_site_fixes",
                fixes_when_sql(
                    ("site_placeholder", fix_sql("site", rules.PLACEHOLDER_TO_NULL, "text_site", null)),
                    (
                        "site_candidate IS NOT NULL AND site_candidate != text_site",
                        fix_sql("site", rules.SITE_SCHEME_FIXED, "text_site", "site_candidate"),
                    ),
                    (
                        "site_candidate IS NOT NULL AND NOT __site_valid",
                        fix_sql("site", rules.PLACEHOLDER_TO_NULL, "site_candidate", null),
                    ),
                ),
            ),
            "phone": "CASE WHEN NOT phone_placeholder THEN text_phone END",
            "phone_fixes": concat_fixes_sql(
                "text_phone_fixes",
                fixes_when_sql(
                    ("phone_placeholder", fix_sql("phone", rules.PLACEHOLDER_TO_NULL, "text_phone", null))
                ),
            ),
            "id": "text_id",
            "name": "text_name",
            "category": "text_category",
            "address": "text_address",
            "__key_name": fx.match_key_name_sql("text_name"),
        },
    )
    fix_cols = [JOURNAL_FIXES[f] for f in JOURNAL_FIELD_ORDER]
    df = with_sql(
        df,
        {
            "phone_norm": fx.phone_digits_sql("phone"),
            "phone_warning": fx.phone_warning_sql("phone"),
            "dedup_key": fx.match_key_from_name_part_sql("__key_name", "city", "text_address"),
            "shifted": "(category_is_city AND category IS NOT NULL AND city IS NULL)",
            "fixes": concat_fixes_sql(*fix_cols),
        },
    )
    drop = [c for c in df.columns if c.startswith("__")] + [
        "canonical", "site_placeholder", "phone_placeholder", *fix_cols,
    ]
    return df.drop(*drop)


def for_load(cleaned: DataFrame) -> DataFrame:
    """Cleaned records with only the raw values that reject reasons name, and no intermediate ones.

    Loads write and shuffle these records several times.
    """
    named = ("raw_rating", "raw_reviews_count", "raw_city")
    return cleaned.drop(*[c for c in cleaned.columns if c.startswith(("raw_", "text_")) and c not in named])


def fixes_for(fields: tuple[str, ...]):
    """The fixes of some fields, in journal order (each field's fixes in the order made)."""
    return F.filter(F.col("fixes"), lambda f: f["field"].isin(*fields))


def clean_text(cleaned: DataFrame) -> DataFrame:
    """Cleaned id, name, category and address with their fixes in that order."""
    return cleaned.select(
        "source_file",
        "row_number",
        "id",
        "name",
        "category",
        "address",
        fixes_for(TEXT_FIELDS).alias("fixes"),
    )


def repair_mojibake(cleaned: DataFrame) -> DataFrame:
    """Every repaired encoding: record, field, the original and the repaired text."""
    exploded = cleaned.select("source_file", "row_number", F.explode("fixes").alias("f"))
    return exploded.filter(F.col("f.fix_code") == rules.MOJIBAKE_FIXED).select(
        "source_file",
        "row_number",
        F.col("f.field").alias("field"),
        F.col("f.old_value").alias("old_value"),
        F.col("f.new_value").alias("new_value"),
    )


def canonicalize_cities(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("source_file", "row_number", "city", fixes_for(("city",)).alias("fixes"))


def null_placeholders(cleaned: DataFrame) -> DataFrame:
    """Rating, site and phone values that are no-value tokens, and whether logged."""
    rating_text = trim_whitespace(F.col("raw_rating"))
    candidates = F.array(
        F.struct(F.lit("rating").alias("field"), rating_text.alias("value")),
        F.struct(F.lit("site").alias("field"), F.col("text_site").alias("value")),
        F.struct(F.lit("phone").alias("field"), F.col("text_phone").alias("value")),
    )
    exploded = cleaned.select("source_file", "row_number", F.explode(candidates).alias("c"))
    value = F.col("c.value")
    return exploded.filter(value.isNotNull() & fx.is_placeholder(value)).select(
        "source_file",
        "row_number",
        F.col("c.field").alias("field"),
        value.alias("value"),
        (value != "").alias("logged"),
    )


def clean_ratings(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "source_file",
        "row_number",
        "rating",
        F.col("rating_error").alias("error"),
        fixes_for(("rating",)).alias("fixes"),
    )


def clean_review_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "source_file", "row_number", "reviews_count", F.col("reviews_error").alias("error")
    )


def clean_sites(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "source_file",
        "row_number",
        "site",
        F.col("site_warning").alias("warning"),
        fixes_for(("site",)).alias("fixes"),
    )


def audit_phones(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "source_file",
        "row_number",
        "phone",
        "phone_norm",
        F.col("phone_warning").alias("warning"),
        fixes_for(("phone",)).alias("fixes"),
    )


def add_match_key(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("source_file", "row_number", "dedup_key")


__all__ = [
    "FIXES_TYPE",
    "all_raw_records",
    "clean_records",
    "clean_text",
    "repair_mojibake",
    "canonicalize_cities",
    "null_placeholders",
    "clean_ratings",
    "clean_review_counts",
    "clean_sites",
    "audit_phones",
    "add_match_key",
]
