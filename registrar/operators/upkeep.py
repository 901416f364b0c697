"""Upkeep of stored companies: merging twins, cleaning again, and what a page load overwrites."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.functions.fields import phone_digits_sql
from registrar.operators.cleaning import clean_records
from registrar.operators.dimensions import extend_dimension, id_to_name, name_to_id
from registrar.operators.joins import broadcast_if_small, left_join_nullable
from registrar.operators.journals import FIX_COLUMNS
from registrar.operators.merge import DIRECTORY_COLUMNS
from registrar.operators.validation import check_constraints

Stage = Callable[[DataFrame, str], DataFrame]

# What cleaning a stored company again can change, in journal order.
RECLEANED = ("name", "category_id", "city_id", "address", "site", "phone", "phone_norm", "dedup_key")
# Violations that say a stored row cannot be trusted, so it is left for review.
UNTRUSTED = ("BAD_ID", "DUPLICATE_ID", "BLANK_NAME", "BAD_RATING", "BAD_REVIEWS")


def merge_twins(directory: DataFrame, run_ts: datetime, stage: Stage) -> dict[str, DataFrame]:
    """Merge stored companies that share a match key; the one with the smallest id stays.

    Returns the ``directory`` with ``merged_ids`` (the ids that went into each
    row), and ``merged_companies``: each removed id with the ``kept_id`` it went
    into. The kept row takes a site or phone it lacks from the next row that
    has one, in id order.
    """

    def first_of(column: str):
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("id"))).alias("any_" + column)

    groups = (
        directory.filter(F.col("dedup_key").isNotNull())
        .groupBy("dedup_key")
        .agg(F.min("id").alias("kept_id"), F.count("*").alias("rows"), first_of("site"), first_of("phone"))
        .filter("rows > 1")
    )
    marked = left_join_nullable(directory, broadcast_if_small(groups), "dedup_key")
    marked = stage(marked.select(*DIRECTORY_COLUMNS, "kept_id", "any_site", "any_phone"), "twins")
    gone = marked.filter("kept_id <> id").select(F.col("id").alias("removed_id"), "kept_id")
    lists = gone.groupBy(F.col("kept_id").alias("id")).agg(F.array_sort(F.collect_list("removed_id")).alias("merged_ids"))
    kept = marked.filter("kept_id is null or kept_id = id").join(lists, "id", "left")
    merged = F.col("merged_ids").isNotNull()
    values = {
        "site": F.coalesce("site", "any_site"),
        "phone": F.coalesce("phone", "any_phone"),
        "phone_norm": F.when(F.col("phone").isNull() & F.col("any_phone").isNotNull(), F.expr(phone_digits_sql("any_phone")))
        .otherwise(F.col("phone_norm")),
        "updated_at": F.when(merged, F.lit(run_ts).cast("timestamp")).otherwise(F.col("updated_at")),
    }
    none = F.array().cast("array<string>")
    return {
        "directory": kept.select(
            *[values.get(c, F.col(c)).alias(c) for c in DIRECTORY_COLUMNS], F.coalesce("merged_ids", none).alias("merged_ids")
        ),
        "merged_companies": gone.select("removed_id", "kept_id", F.lit(run_ts).cast("timestamp").alias("merged_at")),
    }


def _changes(old: dict, new: dict):
    """An array of (field, old_value, new_value) for all fields whose values differ."""
    return F.array_compact(
        F.array(
            *[
                F.when(
                    ~old[f].eqNullSafe(new[f]),
                    F.struct(
                        F.lit(f).alias("field"),
                        old[f].cast("string").alias("old_value"),
                        new[f].cast("string").alias("new_value"),
                    ),
                )
                for f in old
            ]
        )
    )


def overwritten_values(accepted: DataFrame, full: DataFrame) -> DataFrame:
    """Stored values that accepted page records replace or erase, one row each.

    ``full`` has the stored companies with their category and city names.
    """
    fields = ("name", "category", "city", "address", "rating", "reviews_count", "site", "phone")
    types = {"rating": "decimal(2,1)", "reviews_count": "int"}
    stored = full.select("id", F.struct(*fields).alias("old"))
    new = F.struct(*[F.col(f).cast(types.get(f, "string")).alias(f) for f in fields])
    both = accepted.select("id", "source_file", new.alias("new")).join(stored, "id")
    changes = _changes({f: F.col("old." + f) for f in fields}, {f: F.col("new." + f) for f in fields})
    return both.select("id", "source_file", F.explode(changes).alias("c")).select(
        "id", "c.*", F.col("c.new_value").isNull().alias("erased"), "source_file"
    )


def _with_names(directory: DataFrame, cities: DataFrame, categories: DataFrame) -> DataFrame:
    """Stored rows with the names of their ``category`` and ``city``."""
    for dim, key, name in ((categories, "category_id", "category"), (cities, "city_id", "city")):
        names = id_to_name(dim).select(F.col("id").alias(key), F.col("name").alias(name))
        directory = directory.join(broadcast_if_small(names), key, "left")
    return directory


def reclean(state: dict[str, DataFrame], aliases: DataFrame, run_ts: datetime, stage: Stage) -> dict[str, DataFrame]:
    """Apply today's cleaning rules and aliases to every stored company.

    Returns the ``directory`` with a column ``changed``, the dimensions extended
    by new names (in binary order), and the ``fix_log`` with one more row for
    each changed value. Rows with an invalid id, name, rating or review count
    stay as stored. A category or city keeps its id while its name stays; an id
    without a dimension row becomes NULL.
    """
    cities, categories = state["city_names"], state["category_names"]
    found = check_constraints(state["directory"], cities, categories)
    found = found.filter((F.col("table_name") == "directory") & F.col("check").isin(*UNTRUSTED))
    untrusted = broadcast_if_small(found.select(F.col("row_ref").alias("ref"), F.lit(True).alias("untrusted")).distinct())
    named = _with_names(state["directory"].select(*DIRECTORY_COLUMNS), cities, categories)
    named = named.withColumn("ref", F.coalesce("id", F.lit("NULL"))).join(untrusted, "ref", "left")
    raw = named.select(
        F.lit("").alias("source_file"),
        F.lit(0).cast("long").alias("row_number"),
        F.lit("").alias("raw"),
        *[F.col(f).cast("string").alias(f) for f in rules.FEED_COLUMNS],
        F.struct("*").alias("origin"),
    )
    cleaned = clean_records(raw, aliases)
    trusted = F.col("origin.untrusted").isNull()
    renamed = {
        name: F.when(trusted & ~F.col(name).eqNullSafe(F.col("origin." + name)), F.col(name)).alias("new_" + name)
        for name in ("category", "city")
    }
    cleaned = stage(cleaned.select("*", *renamed.values()), "recleaned")
    dims = {}
    for dim, name in (("category_names", "category"), ("city_names", "city")):
        new = cleaned.select(F.lit(0).alias("load_order"), F.col("new_" + name).alias("source_file"), F.lit(0).alias("row_number"), F.col("new_" + name).alias(name))
        dims[dim] = stage(extend_dimension(state[dim], new, name), dim)
        ids = name_to_id(dims[dim]).select(F.col("name").alias("new_" + name), F.col("id").alias(name + "_id"))
        cleaned = cleaned.join(broadcast_if_small(ids), "new_" + name, "left")
    stored = {c: F.col("origin." + c) for c in DIRECTORY_COLUMNS}
    values = {c: F.col(c) for c in RECLEANED}
    for name in ("category", "city"):
        kept = F.when(F.col(name).isNotNull(), F.coalesce(name + "_id", stored[name + "_id"]))
        values[name + "_id"] = kept.cast("long")
    values = {c: F.when(trusted, value).otherwise(stored[c]) for c, value in values.items()}
    cleaned = cleaned.select("origin", *[value.alias(c) for c, value in values.items()])
    changes = _changes({c: stored[c] for c in RECLEANED}, {c: F.col(c) for c in RECLEANED})
    cleaned = stage(cleaned.select("*", changes.alias("changes")), "changes")
    changed = F.size("changes") > 0
    now = F.lit(run_ts).cast("timestamp")
    values = {c: F.col(c) for c in RECLEANED} | {"updated_at": F.when(changed, now).otherwise(stored["updated_at"])}
    fixes = cleaned.select("origin", F.posexplode("changes").alias("fix_index", "c")).select(
        F.coalesce("origin.source_file", F.lit("")).alias("source_file"),
        F.lit(None).cast("long").alias("row_number"),
        F.col("fix_index").cast("int"),
        F.col("origin.id").alias("external_id"),
        "c.field",
        F.lit(rules.RECLEANED).alias("fix_code"),
        "c.old_value",
        "c.new_value",
        now.alias("created_at"),
    )
    return {
        "directory": cleaned.select(*[values.get(c, stored[c]).alias(c) for c in DIRECTORY_COLUMNS], changed.alias("changed")),
        **dims,
        "fix_log": state["fix_log"].select(*FIX_COLUMNS).unionByName(fixes),
    }
