"""Analytics over the stored directory: categories, cities, sites, sources, totals.

Rounded shares and means are computed from integer sums with exact integer
arithmetic (round half up, away from zero), so results never depend on
floating-point ties. Medians are exact: Spark's percentile keeps a count per
distinct value, and a one-decimal rating has at most 51 of them, so the
aggregation buffer stays tiny however many companies a city holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.functions.text import trim_whitespace
from registrar.operators.joins import attach_row
from registrar.operators.lists import ordered_joins


def _floor_div(x: Column, y: Column) -> Column:
    """Exact integer division of a non-negative integer by a positive one."""
    return ((x - x % y).cast("decimal(38,0)") / y.cast("decimal(38,0)")).cast("long")


def round_ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero to ``scale`` decimals, exactly.

    Integer numerator and positive integer denominator; NULL when den is 0.
    """
    p = 10**scale
    a = F.abs(num).cast("long")
    d = den.cast("long")
    q = _floor_div(a * (2 * p) + d, d * 2)
    r = (F.signum(num) * q).cast("double") / p
    return F.when(den > 0, r)


def exact_median_tenths(value_tenths: Column) -> Column:
    """Continuous median of integer tenths, returned in tenths (may end in .5)."""
    return F.percentile(value_tenths, F.lit(0.5))


def top_categories(full: DataFrame, n: int = 5) -> DataFrame:
    """The n largest categories and each one's share of all categorised companies.

    Ties in size go to the smaller name (binary order). The share is computed
    before the limit and rounded half up to one decimal.
    """
    counts = full.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("companies")
    )
    total = counts.agg(F.sum("companies").alias("total"))
    ranked = attach_row(counts, total).select(
        "category",
        F.col("companies").cast("long"),
        round_ratio(F.col("companies") * 100, F.col("total"), 1).alias("share_pct"),
    )
    return ranked.orderBy(F.col("companies").desc(), F.col("category")).limit(n)


TOP_CATEGORIES_SQL = """
WITH full_rows AS (
  SELECT c.name AS category
  FROM directory d LEFT JOIN (SELECT id, min(name) AS name FROM category_names GROUP BY id) c
    ON c.id = d.category_id
),
counts AS (
  SELECT category, count(*) AS companies FROM full_rows
  WHERE category IS NOT NULL GROUP BY category
),
tot AS (SELECT sum(companies) AS total FROM counts)
SELECT category, companies,
       CAST((2000 * companies + total) // (2 * total) AS DOUBLE) / 10 AS share_pct
FROM counts, tot
ORDER BY companies DESC, category
LIMIT 5
"""


def _rated_city_rows(full: DataFrame, min_reviews: int) -> DataFrame:
    return full.filter(
        (F.col("reviews_count") >= min_reviews)
        & F.col("rating").isNotNull()
        & F.col("city").isNotNull()
    ).select(
        "city",
        (F.col("rating") * 10).cast("long").alias("tenths"),
        F.col("reviews_count").cast("long").alias("reviews_count"),
    )


def city_ratings(full: DataFrame, min_reviews: int = 10, min_companies: int = 3, approx: bool = False) -> DataFrame:
    """Mean and median rating per city over rated companies with enough reviews.

    Cities need at least ``min_companies`` such companies. Means and medians
    are rounded half up to two decimals; rows are ordered by the unrounded
    mean, descending, then city. With ``approx`` the median is an observed
    rating within 0.01% rank error (percentile_approx), for very large groups.
    """
    rows = _rated_city_rows(full, min_reviews)
    median = (
        F.percentile_approx("tenths", 0.5, 10000).cast("double")
        if approx
        else exact_median_tenths(F.col("tenths"))
    )
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("tenths").alias("sum_tenths"),
        median.alias("median_tenths"),
        F.sum("reviews_count").alias("total_reviews"),
    )
    agg = agg.filter(F.col("companies") >= min_companies)
    out = agg.select(
        "city",
        F.col("companies").cast("long"),
        round_ratio(F.col("sum_tenths"), F.col("companies") * 10, 2).alias("avg_rating"),
        F.round(F.col("median_tenths") / 10, 2).alias("median_rating"),
        F.col("total_reviews").cast("long"),
        (F.col("sum_tenths") / F.col("companies")).alias("__mean"),
    )
    return out.orderBy(F.col("__mean").desc(), F.col("city")).drop("__mean")


CITY_RATINGS_SQL = """
WITH full_rows AS (
  SELECT ci.name AS city, d.rating, d.reviews_count
  FROM directory d LEFT JOIN (SELECT id, min(name) AS name FROM city_names GROUP BY id) ci
    ON ci.id = d.city_id
),
r AS (
  SELECT city, CAST(round(rating * 10) AS BIGINT) AS tenths, CAST(reviews_count AS BIGINT) AS reviews_count
  FROM full_rows WHERE reviews_count >= 10 AND rating IS NOT NULL AND city IS NOT NULL
),
g AS (
  SELECT city, count(*) AS companies, sum(tenths) AS s,
         quantile_cont(CAST(tenths AS DOUBLE), 0.5) AS med, sum(reviews_count) AS total_reviews
  FROM r GROUP BY city HAVING count(*) >= 3
)
SELECT city, companies,
       CAST((2 * 100 * s + 10 * companies) // (2 * 10 * companies) AS DOUBLE) / 100 AS avg_rating,
       round(med / 10, 2) AS median_rating,
       CAST(total_reviews AS BIGINT) AS total_reviews
FROM g
ORDER BY CAST(s AS DOUBLE) / companies DESC, city
"""


def site_share(full: DataFrame) -> DataFrame:
    """Per category: companies, how many have a site, and the share in percent."""
    agg = full.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("site").isNotNull()).alias("with_site"),
    )
    out = agg.select(
        "category",
        F.col("companies").cast("long"),
        F.col("with_site").cast("long"),
        round_ratio(F.col("with_site") * 100, F.col("companies"), 1).alias("share_pct"),
    )
    return out.orderBy(F.col("share_pct").desc(), F.col("category"))


SITE_SHARE_SQL = """
WITH full_rows AS (
  SELECT c.name AS category, d.site
  FROM directory d LEFT JOIN (SELECT id, min(name) AS name FROM category_names GROUP BY id) c
    ON c.id = d.category_id
),
g AS (
  SELECT category, count(*) AS companies, count(site) AS with_site
  FROM full_rows WHERE category IS NOT NULL GROUP BY category
)
SELECT category, companies, with_site,
       CAST((2000 * with_site + companies) // (2 * companies) AS DOUBLE) / 10 AS share_pct
FROM g ORDER BY share_pct DESC, category
"""


def _shared(directory: DataFrame, key: Column, key_name: str) -> DataFrame:
    rows = directory.filter(key.isNotNull()).select(
        key.alias(key_name),
        F.col("id"),
        F.concat(F.col("id"), F.lit(" ("), F.coalesce(F.col("name"), F.lit("")), F.lit(")")).alias("member"),
    )
    counts = rows.groupBy(key_name).agg(F.count(F.lit(1)).alias("companies")).filter(
        F.col("companies") > 1
    )
    shared_rows = rows.join(counts.select(key_name), key_name, "left_semi")
    lists = ordered_joins(
        shared_rows, [key_name], "id", [("id", ", ", "ids"), ("member", "; ", "members")]
    )
    out = counts.join(lists, key_name)
    return out.select(key_name, F.col("companies").cast("long"), "ids", "members").orderBy(
        F.col("companies").desc(), F.col(key_name)
    )


def shared_sites(directory: DataFrame) -> DataFrame:
    """Lower-cased sites used by more than one stored company, with their companies."""
    return _shared(directory, F.lower(F.col("site")), "site")


def shared_phones(directory: DataFrame) -> DataFrame:
    """Phone digits used by more than one stored company, with their companies."""
    return _shared(directory, F.col("phone_norm"), "phone_norm")


SHARED_SITES_SQL = """
SELECT lower(site) AS site, count(*) AS companies,
       string_agg(id, ', ' ORDER BY id, id || ' (' || coalesce(name, '') || ')') AS ids,
       string_agg(id || ' (' || coalesce(name, '') || ')', '; ' ORDER BY id, id || ' (' || coalesce(name, '') || ')') AS members
FROM directory WHERE site IS NOT NULL
GROUP BY lower(site) HAVING count(*) > 1
ORDER BY companies DESC, site
"""

SHARED_PHONES_SQL = """
SELECT phone_norm, count(*) AS companies,
       string_agg(id, ', ' ORDER BY id, id || ' (' || coalesce(name, '') || ')') AS ids,
       string_agg(id || ' (' || coalesce(name, '') || ')', '; ' ORDER BY id, id || ' (' || coalesce(name, '') || ')') AS members
FROM directory WHERE phone_norm IS NOT NULL
GROUP BY phone_norm HAVING count(*) > 1
ORDER BY companies DESC, phone_norm
"""


def outreach_contacts(directory: DataFrame, full: DataFrame) -> DataFrame:
    """Companies with a site or phone that no other company has, and only those contacts.

    Sites are compared without case, phones by their digits. ``full`` has the
    companies with their category and city names.
    """
    sites = directory.filter(trim_whitespace(F.col("site")) != "").groupBy(F.lower("site"))
    phones = directory.filter(F.col("phone_norm").isNotNull()).groupBy("phone_norm")
    own = [
        groups.agg(F.count("*").alias("n"), F.min("id").alias("id"), F.min(c).alias(c)).filter("n = 1").select("id", c)
        for groups, c in ((sites, "site"), (phones, "phone"))
    ]
    contacts = own[0].join(own[1], "id", "full")
    return full.select("id", "name", "category", "city").join(contacts, "id").select(
        "id", "name", "category", "city", "site", "phone"
    )


OUTREACH_CONTACTS_SQL = """
WITH s AS (
  SELECT min(id) AS id, min(site) AS site FROM directory WHERE trim(site) <> '' GROUP BY lower(site) HAVING count(*) = 1
),
p AS (
  SELECT min(id) AS id, min(phone) AS phone FROM directory
  WHERE phone_norm IS NOT NULL GROUP BY phone_norm HAVING count(*) = 1
)
SELECT d.id, d.name, c.name AS category, ci.name AS city, s.site, p.phone
FROM directory d
LEFT JOIN s ON s.id = d.id
LEFT JOIN p ON p.id = d.id
LEFT JOIN (SELECT id, min(name) AS name FROM category_names GROUP BY id) c ON c.id = d.category_id
LEFT JOIN (SELECT id, min(name) AS name FROM city_names GROUP BY id) ci ON ci.id = d.city_id
WHERE s.id IS NOT NULL OR p.id IS NOT NULL
"""


def directory_totals(directory: DataFrame, cities: DataFrame, categories: DataFrame) -> DataFrame:
    """Companies overall and per source, and the size of each dimension: one row."""
    d = directory.agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("source") == rules.SOURCE_PAGES).alias("from_json"),
        F.count_if(F.col("source") == rules.SOURCE_FEED).alias("from_csv"),
    )
    c = cities.agg(F.count(F.lit(1)).alias("cities"))
    k = categories.agg(F.count(F.lit(1)).alias("categories"))
    out = attach_row(attach_row(d, c), k)
    return out.select(*[F.col(x).cast("long") for x in ("companies", "from_json", "from_csv", "cities", "categories")])


DIRECTORY_TOTALS_SQL = """
SELECT (SELECT count(*) FROM directory) AS companies,
       (SELECT count(*) FROM directory WHERE source = 'json_pages') AS from_json,
       (SELECT count(*) FROM directory WHERE source = 'review_csv') AS from_csv,
       (SELECT count(*) FROM city_names) AS cities,
       (SELECT count(*) FROM category_names) AS categories
"""


def source_distribution(directory: DataFrame, approx: bool = False) -> DataFrame:
    """Per source: rows, mean and median rating, mean review count.

    Means of ratings round half up to three decimals, medians to two, mean
    reviews to one; rating statistics are NULL for a source with no rating.
    With ``approx`` the median is an observed rating (percentile_approx).
    """
    tenths = (F.col("rating") * 10).cast("long")
    median = (
        F.percentile_approx(tenths, 0.5, 10000).cast("double") if approx else exact_median_tenths(tenths)
    )
    agg = directory.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(tenths).alias("rated"),
        F.sum(tenths).alias("sum_tenths"),
        median.alias("median_tenths"),
        F.sum(F.col("reviews_count").cast("long")).alias("sum_reviews"),
        F.count("reviews_count").alias("with_reviews"),
    )
    return agg.select(
        "source",
        F.col("n").cast("long"),
        round_ratio(F.col("sum_tenths"), F.col("rated") * 10, 3).alias("avg_rating"),
        F.round(F.col("median_tenths") / 10, 2).alias("median_rating"),
        round_ratio(F.col("sum_reviews"), F.col("with_reviews"), 1).alias("avg_reviews"),
    )


SOURCE_DISTRIBUTION_SQL = """
WITH g AS (
  SELECT source, count(*) AS n, count(rating) AS rated,
         sum(CAST(round(rating * 10) AS BIGINT)) AS s,
         quantile_cont(CAST(round(rating * 10) AS DOUBLE), 0.5) AS med,
         sum(CAST(reviews_count AS BIGINT)) AS sr, count(reviews_count) AS nr
  FROM directory GROUP BY source
)
SELECT source, n,
       CASE WHEN rated > 0 THEN sign(s) * ((2 * 1000 * abs(s) + 10 * rated) // (2 * 10 * rated)) / 1000.0 END AS avg_rating,
       round(med / 10, 2) AS median_rating,
       CASE WHEN nr > 0 THEN sign(sr) * ((2 * 10 * abs(sr) + nr) // (2 * nr)) / 10.0 END AS avg_reviews
FROM g
"""


def rating_without_reviews(directory: DataFrame, source: str = rules.SOURCE_FEED) -> DataFrame:
    """Companies of one source that carry a rating but have no reviews."""
    return (
        directory.filter(
            (F.col("source") == source) & F.col("rating").isNotNull() & (F.col("reviews_count") == 0)
        )
        .select("id", "name", "rating", "reviews_count")
        .orderBy("id")
    )


RATING_WITHOUT_REVIEWS_SQL = """
SELECT id, name, rating, reviews_count FROM directory
WHERE source = 'review_csv' AND rating IS NOT NULL AND reviews_count = 0
ORDER BY id
"""
