"""City and category dimensions, and the directory view with names resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.joins import broadcast_if_small
from registrar.operators.numbering import number_rows

COMPANIES_FULL_COLUMNS = (
    "id", "name", "category", "city", "address", "rating", "reviews_count", "site", "phone",
    "source", "source_file", "created_at", "updated_at",
)


def extend_dimension(dim: DataFrame, accepted: DataFrame, column: str) -> DataFrame:
    """Give unseen names of accepted records new ids; keep every existing row.

    ``accepted`` holds ``column`` and its order (``load_order``, source_file,
    row_number). New ids continue from the largest existing id, in order of
    first appearance. NULL names get no row and nothing is deleted.
    """
    first = (
        accepted.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("name"))
        .agg(F.min(F.struct("load_order", "source_file", "row_number")).alias("p"))
        .select("name", "p.*")
    )
    new = first.join(dim.select("name").filter(F.col("name").isNotNull()).distinct(), "name", "left_anti")
    max_id = dim.agg(F.max("id")).first()[0] or 0
    numbered = number_rows(new, ["load_order", "source_file", "row_number"], start=max_id + 1, name="id")
    return dim.select(F.col("id").cast("long"), "name").unionByName(
        numbered.select(F.col("id").cast("long"), "name")
    )


def name_to_id(dim: DataFrame) -> DataFrame:
    """One id per name (the smallest), for resolving cleaned names."""
    return dim.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min("id").alias("id"))


def id_to_name(dim: DataFrame) -> DataFrame:
    """One name per id, so a repeated dimension id cannot multiply companies."""
    return dim.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("name").alias("name"))


def companies_full(directory: DataFrame, cities: DataFrame, categories: DataFrame) -> DataFrame:
    """Stored companies with category and city names; companies without either are kept."""
    cat = broadcast_if_small(
        id_to_name(categories).select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    )
    city = broadcast_if_small(
        id_to_name(cities).select(F.col("id").alias("city_id"), F.col("name").alias("city"))
    )
    out = directory.join(cat, "category_id", "left").join(city, "city_id", "left")
    return out.select(*COMPANIES_FULL_COLUMNS)


COMPANIES_FULL_SQL = """
SELECT d.id, d.name, c.name AS category, ci.name AS city, d.address, d.rating, d.reviews_count,
       d.site, d.phone, d.source, d.source_file, d.created_at, d.updated_at
FROM directory d
LEFT JOIN (SELECT id, min(name) AS name FROM category_names GROUP BY id) c ON c.id = d.category_id
LEFT JOIN (SELECT id, min(name) AS name FROM city_names GROUP BY id) ci ON ci.id = d.city_id
"""
