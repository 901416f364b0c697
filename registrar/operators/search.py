"""Directory search: one request, every logged request at once, and the facet lists.

A search ANDs a literal, case-insensitive substring match on the name with
exact city and category filters, counts the matches and returns one clamped
page ordered by review count (descending), name and id.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar import rules
from registrar.functions.text import trim_whitespace
from registrar.operators.joins import broadcast_if_small
from registrar.operators.numbering import number_rows
from registrar.operators.validation import stage

# The white-space class of the cleaning rules, for trimming search terms.
_PY_WS_CLASS = "[\\t\\n\\x0b\\f\\r \\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"
_PY_WHITESPACE = re.compile("^" + _PY_WS_CLASS + "+|" + _PY_WS_CLASS + "+$")
# Largest page that is cut with a top-k sort; deeper pages are numbered with a
# distributed sort instead, so no task ever holds more than a bounded top-k.
TOP_K_LIMIT = 10_000
# Places in the order of all companies that one task ranks at most for one search.
BLOCK = 100_000
# Lengths of the name substrings by which terms are looked up.
PARTS = (1, 2, 3, 6)
# What tells searches apart.
SEARCH = ("term_id", "filter_id")
PAGE_COLUMNS = (
    "id", "name", "category", "city", "address", "rating", "reviews_count", "site", "phone",
)


def _finite_int(value, default: int) -> int:
    if value is None:
        return default
    try:
        x = float(value)
    except (TypeError, ValueError):
        return 1
    if not math.isfinite(x):
        return 1
    return int(x)


def clamp_paging(page, per_page, total: int) -> tuple[int, int, int]:
    """(page, per_page, total_pages) as the search endpoint clamps them."""
    pp = min(max(_finite_int(per_page, rules.DEFAULT_PER_PAGE), 1), rules.MAX_PER_PAGE)
    total_pages = max(1, -(-total // pp))
    pg = min(max(_finite_int(page, 1), 1), total_pages)
    return pg, pp, total_pages


def search_filter(search: str | None, city: str | None, category: str | None) -> Column:
    """The match condition; empty or NULL parameters add nothing."""
    cond = F.lit(True)
    term = _PY_WHITESPACE.sub("", search) if search is not None else ""
    if term:
        cond = cond & F.contains(F.lower(F.col("name")), F.lit(term.lower()))
    if city:
        cond = cond & (F.col("city") == city)
    if category:
        cond = cond & (F.col("category") == category)
    return cond


def search_order() -> list[Column]:
    return [F.col("reviews_count").desc(), F.col("name").asc(), F.col("id").asc()]


def search_companies(
    full: DataFrame,
    search: str | None = None,
    city: str | None = None,
    category: str | None = None,
    page=None,
    per_page=None,
) -> DataFrame:
    """One search request answered as the endpoint answers it.

    Counts the matches (one aggregation), clamps page and per_page, then
    fetches that page. Shallow pages use a top-k sort; deep pages a
    distributed numbering, so the work per task stays bounded.
    """
    matches = full.filter(search_filter(search, city, category)).select(*PAGE_COLUMNS)
    total = matches.count()
    pg, pp, total_pages = clamp_paging(page, per_page, total)
    offset = (pg - 1) * pp
    if offset + pp <= TOP_K_LIMIT:
        # At most per_page (<= 100) rows remain, so one small window numbers them.
        rows = matches.orderBy(*search_order()).offset(offset).limit(pp)
        rows = rows.withColumn("position", F.row_number().over(Window.orderBy(*search_order())))
    else:
        numbered = number_rows(
            matches.withColumn("__desc", -F.col("reviews_count").cast("long")),
            ["__desc", "name", "id"],
            1,
            "rank",
        )
        rows = numbered.filter(
            (F.col("rank") > offset) & (F.col("rank") <= offset + pp)
        ).withColumn("position", F.col("rank") - offset).drop("rank", "__desc")
    return rows.select(
        F.col("position").cast("int"),
        *PAGE_COLUMNS,
        F.lit(total).cast("long").alias("total"),
        F.lit(pg).cast("int").alias("page"),
        F.lit(pp).cast("int").alias("per_page"),
        F.lit(total_pages).cast("int").alias("total_pages"),
    ).orderBy("position")


SEARCH_COMPANIES_SQL = """
WITH full_rows AS (
  SELECT d.id, d.name, c.name AS category, ci.name AS city, d.address, d.rating,
         d.reviews_count, d.site, d.phone
  FROM directory d
  LEFT JOIN (SELECT id, min(name) AS name FROM category_names GROUP BY id) c ON c.id = d.category_id
  LEFT JOIN (SELECT id, min(name) AS name FROM city_names GROUP BY id) ci ON ci.id = d.city_id
),
t AS (SELECT count(*) AS total FROM full_rows)
SELECT CAST(row_number() OVER (ORDER BY reviews_count DESC, name, id) AS INTEGER) AS position,
       id, name, category, city, address, rating, reviews_count, site, phone,
       t.total, 1 AS page, 25 AS per_page,
       CAST(greatest(1, (t.total + 24) // 25) AS INTEGER) AS total_pages
FROM full_rows, t
ORDER BY reviews_count DESC, name, id
LIMIT 25
"""


def facet_values(directory: DataFrame, dim: DataFrame, id_column: str) -> DataFrame:
    """Sorted dimension names that at least one stored company uses."""
    used = directory.select(F.col(id_column).alias("id")).filter(F.col("id").isNotNull())
    return dim.join(used, "id", "left_semi").select("name").orderBy("name")


def city_facets(directory: DataFrame, cities: DataFrame) -> DataFrame:
    return facet_values(directory, cities, "city_id")


def category_facets(directory: DataFrame, categories: DataFrame) -> DataFrame:
    return facet_values(directory, categories, "category_id")


CITY_FACETS_SQL = """
SELECT name FROM city_names WHERE id IN (SELECT city_id FROM directory WHERE city_id IS NOT NULL)
ORDER BY name
"""

CATEGORY_FACETS_SQL = """
SELECT name FROM category_names
WHERE id IN (SELECT category_id FROM directory WHERE category_id IS NOT NULL)
ORDER BY name
"""


# ---------------------------------------------------------------- every logged request


def js_number(text: Column) -> Column:
    """Text read as a number the way the search endpoint reads it.

    Surrounding white space is ignored, empty text is 0, decimal or exponent
    notation is parsed, ``Infinity`` is infinite and anything else is NaN.
    """
    from registrar.functions.fields import DECIMAL_TEXT

    t = trim_whitespace(text)
    return (
        F.when(t == "", F.lit(0.0))
        .when(t.rlike("^[+]?Infinity\\z"), F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
        .when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .otherwise(F.lit(float("nan")))
    )


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != float("inf"))


def _trunc_clamp(x: Column, low, high: Column | int) -> Column:
    """Truncate toward zero and clamp to [low, high]; non-finite gives 1."""
    high_c = high if isinstance(high, Column) else F.lit(high)
    clamped = F.least(F.greatest(x, F.lit(float(low))), high_c.cast("double"))
    truncated = F.when(clamped >= 0, F.floor(clamped)).otherwise(F.ceil(clamped))
    return F.when(_finite(x), truncated).otherwise(F.lit(1)).cast("long")


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request id with its normalised filters and raw paging values.

    term is the trimmed, lower-cased search ('' = no name filter). filter_key
    names the city and category, untrimmed; empty ones add no filter.
    """
    once = requests.dropDuplicates(["request_id"])
    term = F.lower(F.coalesce(trim_whitespace(F.col("search")), F.lit("")))
    city = F.when(F.col("city") != "", F.col("city"))
    category = F.when(F.col("category") != "", F.col("category"))
    per_page = F.when(F.col("per_page").isNull(), F.lit(float(rules.DEFAULT_PER_PAGE))).otherwise(
        js_number(F.col("per_page"))
    )
    page = F.when(F.col("page").isNull(), F.lit(1.0)).otherwise(js_number(F.col("page")))
    return once.select(
        "request_id",
        term.alias("term"),
        _filter_key(city, category).alias("filter_key"),
        _trunc_clamp(per_page, 1, rules.MAX_PER_PAGE).alias("per_page"),
        page.alias("page_value"),
    )


def _filter_key(city: Column, category: Column) -> Column:
    """Names a combination of filters; a NULL is left out, which means no filter."""
    return F.to_json(F.struct(city.alias("city"), category.alias("category")))


def _filter_keys() -> Column:
    """The up to four filter combinations that a company's city and category satisfy."""
    none = F.lit(None).cast("string")
    pairs = [(x, y) for x in (none, F.col("city")) for y in (none, F.col("category"))]
    return F.array_distinct(F.array(*[_filter_key(*pair) for pair in pairs]))


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """The distinct values, each with a number that stands for it in large joins."""
    return stage(values.distinct().withColumn(name, F.monotonically_increasing_id()))


def _parts_sql(text: str, lengths) -> str:
    """Distinct overlapping substrings of the given lengths."""
    found = [f"regexp_extract_all({text}, r'(?s)(?=(.{{{k}}}))', 1)" for k in lengths]
    return f"array_distinct(concat({', '.join(found)}))"


def _rarest_parts(names: DataFrame, terms: DataFrame) -> DataFrame:
    """For each term the substring to look it up by: of its longest, the one that fewest names have."""
    cases = " ".join(f"WHEN length(term) >= {k} THEN {_parts_sql('term', [k])}" for k in PARTS[::-1])
    longest = F.expr(f"CASE {cases} END")
    parts = stage(terms.filter("term <> ''").select("term_id", "term", F.explode(longest).alias("part")))
    asked = broadcast_if_small(parts.select("part").distinct())
    used = names.select(F.explode(F.expr(_parts_sql("lname", PARTS))).alias("part")).join(asked, "part")
    counts = used.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # A substring that no company has ranks first: its term finds nothing.
    rank = F.struct(F.coalesce("n", F.lit(0)), "part")
    return stage(parts.join(counts, "part", "left").groupBy("term_id", "term").agg(F.min_by("part", rank).alias("part")))


def term_matches(companies: DataFrame, terms: DataFrame, filters: DataFrame) -> DataFrame:
    """(term_id, filter_ids, place) for every term and company whose name has it.

    filter_ids are the asked filter combinations that the company satisfies.
    Terms and filters are sent to the companies, which stay where they are: each
    name looks up its substrings among those that terms are found by, and
    candidates are then checked with the exact containment test.
    """
    home = _filter_key(F.col("city"), F.col("category")).alias("home")
    homes = companies.select("city", "category").distinct().select(home, F.explode(_filter_keys()).alias("filter_key"))
    fitting = homes.join(broadcast_if_small(filters), "filter_key")
    fitting = stage(fitting.groupBy("home").agg(F.collect_list("filter_id").alias("filter_ids")))
    names = companies.select("place", F.lower("name").alias("lname"), home).join(broadcast_if_small(fitting), "home")
    lookup = broadcast_if_small(_rarest_parts(names, terms))
    named = names.select("*", F.explode(F.expr(_parts_sql("lname", PARTS))).alias("part")).join(lookup, "part")
    unnamed = names.crossJoin(F.broadcast(terms.filter("term = ''").select("term_id")))
    columns = ("term_id", "filter_ids", "place")
    return named.filter(F.contains("lname", "term")).select(*columns).unionByName(unnamed.select(*columns))


def _asked(requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parsed requests by the numbers of their term and filters, and both lists."""
    parsed = stage(parse_requests(requests))
    terms = _numbered(parsed.select("term"), "term_id")
    filters = _numbered(parsed.select("filter_key"), "filter_id")
    numbered = parsed.join(broadcast_if_small(terms), "term").join(broadcast_if_small(filters), "filter_key")
    return numbered.drop("term", "filter_key"), terms, filters


def _answered(asked: DataFrame, totals: DataFrame) -> DataFrame:
    """Requests with their number of matches and clamped page."""
    with_totals = asked.join(totals, list(SEARCH), "left").withColumn(
        "total", F.coalesce(F.col("total"), F.lit(0)).cast("long")
    )
    pages = F.greatest(F.lit(1), F.ceil(F.col("total") / F.col("per_page"))).cast("long")
    return with_totals.withColumn("total_pages", pages).withColumn(
        "page", _trunc_clamp(F.col("page_value"), 1, F.col("total_pages"))
    )


def search_match_totals(full: DataFrame, requests: DataFrame) -> DataFrame:
    """For every logged request: matches, and the page and page size it would get."""
    asked, terms, filters = _asked(requests)
    # Only counted, so the companies need no order.
    companies = full.select("name", "city", "category", F.lit(0).alias("place"))
    matches = term_matches(companies, terms, filters).select("term_id", F.explode("filter_ids").alias("filter_id"))
    # Staged, so that the join goes by the size that the counts really have.
    totals = stage(matches.groupBy(*SEARCH).agg(F.count(F.lit(1)).alias("total")))
    return _answered(asked, totals.hint("merge")).select(
        "request_id",
        "total",
        F.col("page").cast("int"),
        F.col("per_page").cast("int"),
        F.col("total_pages").cast("int"),
    )


def search_request_stats(full: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests and results of every distinct search, to spot those that find nothing.

    Searches are equal if their terms are, but for case and outer white space,
    and their city and category are exactly. A request logged twice counts once.
    """
    term = F.lower(trim_whitespace(F.col("search")))
    filters = requests.select(
        "request_id",
        F.nullif(term, F.lit("")).alias("search"),
        F.nullif("city", F.lit("")).alias("city"),
        F.nullif("category", F.lit("")).alias("category"),
    ).distinct()
    totals = search_match_totals(full, requests).select("request_id", "total").distinct()
    stats = filters.join(totals.hint("merge"), "request_id").groupBy("search", "city", "category").agg(
        F.countDistinct("request_id").alias("requests"), F.max("total").cast("long").alias("results")
    )
    return stats.withColumn("finds_nothing", F.col("results") == 0)


def search_request_batch(full: DataFrame, requests: DataFrame) -> DataFrame:
    """Every logged request answered with its page of companies.

    All searches share one order, so companies are sorted and numbered once.
    A match is then just a search and a company's place in that order.
    Matches are counted by search and block of places; only blocks that a
    requested page touches are ranked, and page columns are joined last.
    """
    asked, terms, filters = _asked(requests)
    # Ties beyond (reviews, name, id) only occur for repeated stored rows; the
    # remaining columns make the order total.
    companies = number_rows(
        full.select(*PAGE_COLUMNS, (-F.col("reviews_count").cast("long")).alias("__desc")),
        ["__desc", "name", "id", "category", "city", "address", "rating", "site", "phone"],
        0,
        "place",
    ).drop("__desc")
    matches = term_matches(companies, terms, filters).select(
        "term_id", F.explode("filter_ids").alias("filter_id"), "place", F.floor(F.col("place") / BLOCK).alias("block")
    )
    earlier = Window.partitionBy(*SEARCH).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = matches.groupBy(*SEARCH, "block").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(asked.select(*SEARCH).distinct().hint("merge"), list(SEARCH), "left_semi")
    blocks = stage(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    answered = _answered(asked, blocks.groupBy(*SEARCH).agg(F.sum("n").alias("total")))
    answered = stage(answered.filter(F.col("total") > 0))
    page_key = [*SEARCH, "page", "per_page"]
    pages = answered.select(
        *page_key,
        ((F.col("page") - 1) * F.col("per_page") + 1).alias("lo"),
        F.least(F.col("page") * F.col("per_page"), F.col("total")).alias("hi"),
    ).distinct()
    touched = stage(
        pages.join(blocks, list(SEARCH))
        .filter((F.col("before") < F.col("hi")) & (F.col("before") + F.col("n") >= F.col("lo")))
        .select(*SEARCH, "block", "before")
        .distinct()
    )
    in_block = Window.partitionBy(*SEARCH, "block").orderBy("place")
    ranked = matches.join(broadcast_if_small(touched), [*SEARCH, "block"]).select(
        *SEARCH, "place", (F.col("before") + F.row_number().over(in_block)).alias("rank")
    )
    rows = (
        pages.select(*page_key, "lo", F.explode(F.sequence("lo", "hi")).alias("rank"))
        .join(ranked.hint("merge"), [*SEARCH, "rank"])
        .select(*page_key, "place", (F.col("rank") - F.col("lo") + 1).cast("int").alias("position"))
        .join(companies.hint("merge"), "place")
    )
    return answered.join(rows.hint("merge"), page_key).select(
        "request_id",
        "position",
        *PAGE_COLUMNS,
        "total",
        F.col("page").cast("int"),
        F.col("per_page").cast("int"),
        F.col("total_pages").cast("int"),
    )
