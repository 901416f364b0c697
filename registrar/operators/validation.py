"""Validation: give every record its first failing load rule.

The two loaders check rules in different orders, so there are two profiles.
"First wins" rules (repeated ids, repeated companies) are decided without a
window over the hot key: the first position per key comes from a partial
aggregation (map-side combined, so a key holding a third of all rows costs
one small row per map task), and the verdict returns to its record through a
join on the record's unique position. No group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.functions.fields import well_formed_id
from registrar.operators.joins import checkpoint_dir, left_join_nullable

POSITION = ("source_file", "row_number")


def position() -> Column:
    return F.struct(F.col("source_file"), F.col("row_number"))


def stage(df: DataFrame) -> DataFrame:
    """Materialise a frame that feeds several branches, cutting its lineage.

    Writes to the session's shared checkpoint folder, so the cleaning
    expressions run once and a lost executor re-reads instead of recomputing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def json_pre_reason() -> Column:
    """Rules 1-4 of the page loader, which look at one record only."""
    return (
        F.when(~well_formed_id(F.col("id")), F.lit(rules.BAD_ID))
        .when(F.col("name").isNull(), F.lit(rules.MISSING_NAME))
        .when(F.col("rating_error").isNotNull(), F.lit(rules.BAD_RATING))
        .when(F.col("reviews_error").isNotNull(), F.lit(rules.BAD_REVIEWS_COUNT))
    )


def _first_claims(df: DataFrame, eligible: Column, extra: list[str], scope: tuple = ()) -> DataFrame:
    """Per id (within ``scope``), the first eligible record's position and chosen columns."""
    inner = [c for c in POSITION if c not in scope]
    return (
        df.filter(eligible)
        .groupBy("id", *scope)
        .agg(F.min(F.struct(*inner, *extra)).alias("c"))
        .select("id", *scope, *[F.col("c." + c).alias(c) for c in (*inner, *extra)])
    )


def _first_per_key(claims: DataFrame, scope: tuple = ()) -> DataFrame:
    """Per non-NULL match key (within ``scope``), the first claim's position and id."""
    return (
        claims.filter(F.col("dedup_key").isNotNull())
        .groupBy("dedup_key", *scope)
        .agg(F.min(F.struct(*POSITION, "id")).alias("k"))
        .select(
            "dedup_key",
            *scope,
            F.col("k.source_file").alias("key_file"),
            F.col("k.row_number").alias("key_row"),
            F.col("k.id").alias("key_id"),
        )
    )


def classify_json(cleaned: DataFrame, scope: tuple = ()) -> DataFrame:
    """Attach reason_code and twin_id to cleaned page records (page loader order).

    1 BAD_ID, 2 MISSING_NAME, 3 BAD_RATING, 4 BAD_REVIEWS_COUNT,
    5 DUPLICATE_ID_IN_SOURCE (an earlier record with the id passed 1-4; it
    keeps the claim even if rule 6 rejects it), 6 DUPLICATE_COMPANY (an
    earlier accepted record of the batch has the same non-NULL match key;
    twin_id names it). Stored companies are not compared. With ``scope``
    (for example ``("source_file",)``) ids and keys are only compared within
    each scope, as when every file is loaded as its own batch.
    """
    base = cleaned.withColumn("pre_reason", json_pre_reason())
    claims = _first_claims(base, F.col("pre_reason").isNull(), ["dedup_key"], scope)
    keys = _first_per_key(claims, scope)
    verdicts = (
        claims.join(keys, ["dedup_key", *scope], "left")
        if scope
        else left_join_nullable(claims, keys, "dedup_key")
    ).select(
        *POSITION,
        F.lit(True).alias("is_claim"),
        F.when(
            F.col("key_file").isNotNull()
            & ((F.col("key_file") != F.col("source_file")) | (F.col("key_row") != F.col("row_number"))),
            F.col("key_id"),
        ).alias("company_twin"),
    )
    out = base.join(verdicts, list(POSITION), "left")
    reason = (
        F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
        .when(F.col("is_claim").isNull(), F.lit(rules.DUPLICATE_ID_IN_SOURCE))
        .when(F.col("company_twin").isNotNull(), F.lit(rules.DUPLICATE_COMPANY))
    )
    return out.select(
        *[c for c in base.columns if c != "pre_reason"],
        F.col("id").alias("external_id"),
        reason.alias("reason_code"),
        F.when(reason == rules.DUPLICATE_COMPANY, F.col("company_twin")).alias("twin_id"),
    )


def feed_pre_reason() -> Column:
    """Rules 1-3 of the feed loader: empty record, missing id, malformed id."""
    return (
        F.when(F.col("all_blank"), F.lit(rules.EMPTY_ROW))
        .when(F.col("id").isNull(), F.lit(rules.MISSING_ID))
        .when(~well_formed_id(F.col("id")), F.lit(rules.BAD_ID))
    )


def feed_record_reason() -> Column:
    """Rules 5-8 of the feed loader, which look at one record only."""
    return (
        F.when(F.col("name").isNull(), F.lit(rules.MISSING_NAME))
        .when(F.col("shifted"), F.lit(rules.COLUMN_SHIFT))
        .when(F.col("rating_error").isNotNull(), F.lit(rules.BAD_RATING))
        .when(F.col("reviews_error").isNotNull(), F.lit(rules.BAD_REVIEWS_COUNT))
    )


def of_feed() -> Column:
    """Whether a stored company came from the feed source."""
    return F.coalesce(F.col("source") == rules.SOURCE_FEED, F.lit(False))


def feed_base(directory: DataFrame, replaced: Column | None = None) -> DataFrame:
    """Stored companies the feed is checked against: all but those it replaces.

    Unless ``replaced`` says otherwise, a feed load replaces its whole source.
    """
    return directory.filter(~(of_feed() if replaced is None else replaced))


def classify_feed(cleaned: DataFrame, directory: DataFrame, replaced: Column | None = None) -> DataFrame:
    """Attach reason_code and twin_id to cleaned feed records (feed loader order).

    1 EMPTY_ROW, 2 MISSING_ID, 3 BAD_ID, 4 DUPLICATE_ID_IN_FILE (an earlier
    record with the id passed 1-3, whatever happened to it later),
    5 MISSING_NAME, 6 COLUMN_SHIFT, 7 BAD_RATING, 8 BAD_REVIEWS_COUNT,
    9 ALREADY_IN_DB (a stored company that stays has the id), 10 DUPLICATE_COMPANY
    (the match key equals a stored key, twin = smallest stored id, or an
    earlier accepted record's key, twin = that record's id).
    """
    base_rows = feed_base(directory, replaced)
    base_ids = base_rows.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("source").alias("stored_source")
    )
    base_keys = base_rows.filter(F.col("dedup_key").isNotNull()).groupBy("dedup_key").agg(
        F.min("id").alias("base_twin_id")
    )
    staged = cleaned.withColumn("pre_reason", feed_pre_reason()).withColumn(
        "record_reason", feed_record_reason()
    )
    claims = _first_claims(staged, F.col("pre_reason").isNull(), ["dedup_key", "record_reason"])
    claims = claims.join(base_ids.select("id", F.lit(True).alias("in_base")), "id", "left")
    claims = left_join_nullable(claims, base_keys, "dedup_key")
    open_claims = claims.filter(
        F.col("record_reason").isNull()
        & F.col("in_base").isNull()
        & F.col("base_twin_id").isNull()
    )
    keys = _first_per_key(open_claims)
    claims = left_join_nullable(claims, keys, "dedup_key")
    first_of_key = (F.col("key_file") == F.col("source_file")) & (
        F.col("key_row") == F.col("row_number")
    )
    claim_reason = (
        F.when(F.col("record_reason").isNotNull(), F.col("record_reason"))
        .when(F.col("in_base").isNotNull(), F.lit(rules.ALREADY_IN_DB))
        .when(F.col("base_twin_id").isNotNull(), F.lit(rules.DUPLICATE_COMPANY))
        .when(F.col("key_file").isNotNull() & ~first_of_key, F.lit(rules.DUPLICATE_COMPANY))
    )
    claim_twin = (
        F.when(F.col("base_twin_id").isNotNull(), F.col("base_twin_id"))
        .when(F.col("key_file").isNotNull() & ~first_of_key, F.col("key_id"))
    )
    verdicts = claims.select(
        *POSITION,
        F.lit(True).alias("is_claim"),
        claim_reason.alias("claim_reason"),
        F.when(claim_reason == rules.DUPLICATE_COMPANY, claim_twin).alias("claim_twin"),
    )
    out = staged.join(verdicts, list(POSITION), "left")
    reason = (
        F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
        .when(F.col("is_claim").isNull(), F.lit(rules.DUPLICATE_ID_IN_FILE))
        .otherwise(F.col("claim_reason"))
    )
    return out.select(
        *[c for c in staged.columns if c not in ("pre_reason", "record_reason")],
        F.col("id").alias("external_id"),
        reason.alias("reason_code"),
        F.col("claim_twin").alias("twin_id"),
    )


def validation_view(classified: DataFrame) -> DataFrame:
    return classified.select(*POSITION, "external_id", "reason_code", "twin_id")


def detect_column_shift(cleaned: DataFrame) -> DataFrame:
    """Records whose category holds a known city while the cleaned city is empty."""
    return cleaned.select(*POSITION, "category", F.col("shifted"))


def check_constraints(directory: DataFrame, cities: DataFrame, categories: DataFrame) -> DataFrame:
    """List every violation of the declared table rules; empty means writable.

    Directory: BAD_ID, DUPLICATE_ID, BLANK_NAME, BAD_RATING, BAD_REVIEWS,
    NULL_SOURCE, NULL_TIME, BAD_CITY, BAD_CATEGORY. Dimensions: DUPLICATE_ID,
    DUPLICATE_NAME, NULL_NAME. Each violating row or value appears once per
    check.
    """
    d = directory
    ref = F.coalesce(F.col("id"), F.lit("NULL"))
    ws_only = F.regexp_replace(F.col("name"), rules.WHITESPACE_CLASS, "") == ""
    row_checks = F.array_compact(
        F.array(
            F.when(~well_formed_id(F.col("id")), F.lit("BAD_ID")),
            F.when(F.col("name").isNull() | ws_only, F.lit("BLANK_NAME")),
            F.when(~F.col("rating").between(0, 5), F.lit("BAD_RATING")),
            F.when(F.col("reviews_count").isNull() | (F.col("reviews_count") < 0), F.lit("BAD_REVIEWS")),
            F.when(F.col("source").isNull(), F.lit("NULL_SOURCE")),
            F.when(F.col("created_at").isNull() | F.col("updated_at").isNull(), F.lit("NULL_TIME")),
        )
    )
    per_row = d.select(ref.alias("row_ref"), F.explode(row_checks).alias("check"))
    dup_ids = (
        d.groupBy(ref.alias("row_ref")).count().filter(F.col("count") > 1)
        .select("row_ref", F.lit("DUPLICATE_ID").alias("check"))
    )
    city_ids = cities.select(F.col("id").alias("city_id")).distinct()
    cat_ids = categories.select(F.col("id").alias("category_id")).distinct()
    bad_city = d.filter(F.col("city_id").isNotNull()).join(city_ids, "city_id", "left_anti").select(
        ref.alias("row_ref"), F.lit("BAD_CITY").alias("check")
    )
    bad_cat = d.filter(F.col("category_id").isNotNull()).join(cat_ids, "category_id", "left_anti").select(
        ref.alias("row_ref"), F.lit("BAD_CATEGORY").alias("check")
    )
    directory_rows = (
        per_row.unionByName(dup_ids).unionByName(bad_city).unionByName(bad_cat)
        .distinct()
        .select(F.lit("directory").alias("table_name"), "check", "row_ref")
    )

    def dim_checks(dim: DataFrame, table: str) -> DataFrame:
        ids = dim.groupBy(F.col("id").cast("string").alias("row_ref")).count().filter("count > 1").select(
            F.lit("DUPLICATE_ID").alias("check"), "row_ref"
        )
        names = dim.filter(F.col("name").isNotNull()).groupBy(F.col("name").alias("row_ref")).count().filter(
            "count > 1"
        ).select(F.lit("DUPLICATE_NAME").alias("check"), "row_ref")
        nulls = dim.filter(F.col("name").isNull()).select(
            F.lit("NULL_NAME").alias("check"), F.coalesce(F.col("id").cast("string"), F.lit("NULL")).alias("row_ref")
        ).distinct()
        return ids.unionByName(names).unionByName(nulls).select(
            F.lit(table).alias("table_name"), "check", "row_ref"
        )

    return directory_rows.unionByName(dim_checks(cities, "city_names")).unionByName(
        dim_checks(categories, "category_names")
    )


CHECK_CONSTRAINTS_SQL = r"""
WITH d AS (SELECT *, coalesce(id, 'NULL') AS ref FROM directory),
v AS (
  SELECT ref, 'BAD_ID' AS chk FROM d WHERE id IS NULL OR NOT regexp_full_match(id, 'c_[0-9]{10}')
  UNION ALL SELECT ref, 'BLANK_NAME' FROM d
    WHERE name IS NULL OR regexp_replace(name, '[\t\n\x{0B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]', '', 'g') = ''
  UNION ALL SELECT ref, 'BAD_RATING' FROM d WHERE rating IS NOT NULL AND (rating < 0 OR rating > 5)
  UNION ALL SELECT ref, 'BAD_REVIEWS' FROM d WHERE reviews_count IS NULL OR reviews_count < 0
  UNION ALL SELECT ref, 'NULL_SOURCE' FROM d WHERE source IS NULL
  UNION ALL SELECT ref, 'NULL_TIME' FROM d WHERE created_at IS NULL OR updated_at IS NULL
  UNION ALL SELECT ref, 'DUPLICATE_ID' FROM d GROUP BY ref HAVING count(*) > 1
  UNION ALL SELECT ref, 'BAD_CITY' FROM d
    WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM city_names WHERE id IS NOT NULL)
  UNION ALL SELECT ref, 'BAD_CATEGORY' FROM d
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM category_names WHERE id IS NOT NULL)
),
dims AS (
  SELECT 'city_names' AS t, * FROM city_names UNION ALL SELECT 'category_names', * FROM category_names
),
w AS (
  SELECT t, 'DUPLICATE_ID' AS chk, CAST(id AS VARCHAR) AS ref FROM dims GROUP BY t, id HAVING count(*) > 1
  UNION ALL SELECT t, 'DUPLICATE_NAME', name FROM dims WHERE name IS NOT NULL GROUP BY t, name HAVING count(*) > 1
  UNION ALL SELECT DISTINCT t, 'NULL_NAME', coalesce(CAST(id AS VARCHAR), 'NULL') FROM dims WHERE name IS NULL
)
SELECT DISTINCT 'directory' AS table_name, chk AS "check", ref AS row_ref FROM v
UNION ALL
SELECT t, chk, ref FROM w
"""
