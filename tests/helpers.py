"""Small builders for test inputs."""

from __future__ import annotations

from pyspark.sql import types as T

from registrar import rules

RAW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_number", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in rules.FEED_COLUMNS]
    + [T.StructField("raw", T.StringType())]
)

# A small alias table in the shape of city_aliases; most entries are real short forms.
ALIASES = [
    ("москва", "Москва"),
    ("moscow", "Москва"),
    ("мск", "Москва"),
    ("санктпетербург", "Санкт-Петербург"),
    ("санкатпетербург", "Санкт-Петербург"),
    ("елкиносеверное", "Ёлкино-Северное"),
]


def raw_records(spark, rows: list[dict]):
    """Raw records from dicts of field values; missing fields are NULL."""
    data = []
    for i, r in enumerate(rows):
        data.append(
            (r.get("source_file", "page_1.json"), r.get("row_number", i + 1))
            + tuple(r.get(f) for f in rules.FEED_COLUMNS)
            + ("{}",)
        )
    return spark.createDataFrame(data, RAW_SCHEMA)


def aliases(spark):
    return spark.createDataFrame(ALIASES, "alias_key string, city string")


def fixes_of(row, field=None):
    return [
        (f["field"], f["fix_code"], f["old_value"], f["new_value"])
        for f in row["fixes"]
        if field is None or f["field"] == field
    ]
