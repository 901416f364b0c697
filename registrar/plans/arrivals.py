"""Page files loaded one by one in arrival order, computed for many files at once.

Loading each landed file as its own batch means: repeated ids and match keys
are only detected within one file, every file's records are upserted on the
directory the earlier files left, and a late file overwrites what earlier
files wrote. The result of that sequence is computed here in bulk: claims
are scoped to the file, the winning record per id is the one of the latest
arrival (a partial aggregation, never a per-id loop), and the ledger gets one
row per file in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.operators.cleaning import clean_records, for_load
from registrar.operators.dimensions import extend_dimension
from registrar.operators.journals import (
    LEDGER_COLUMNS,
    append_run_ledger,
    fix_journal,
    quarantine_rows,
    replace_journals,
)
from registrar.operators.joins import broadcast_if_small
from registrar.operators.merge import DIRECTORY_COLUMNS, VALUE_COLUMNS, directory_rows
from registrar.operators.numbering import number_rows
from registrar.operators.validation import classify_json
from registrar.plans.loads import LoadOutcome, Stage
from registrar.sources.pages import is_page_file, items_and_totals, parsed_pages

ORDER = ("arrived_at", "source_file")


def _count(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def arrivals(page_files: DataFrame) -> DataFrame:
    """Matching page files with their arrival time, the order files are loaded in."""
    return page_files.filter(is_page_file(F.col("file_name"))).select(
        F.col("file_name").alias("source_file"), "arrived_at"
    )


def plan_page_arrivals(
    state: dict[str, DataFrame],
    page_files: DataFrame,
    aliases: DataFrame,
    stage: Stage,
) -> LoadOutcome:
    """Plan loading every page file as its own run, in (arrived_at, file_name) order.

    Each file's run starts at its arrival time. The directory, dimensions,
    journals and ledger equal those of running the single-file load once per
    file in that order.
    """
    files = arrivals(page_files)
    rows = stage(for_load(clean_records(items_and_totals(parsed_pages(page_files)), aliases)), "cleaned")
    totals = rows.filter("origin is not null").select("source_file", F.col("origin").alias("declared_total"))
    cleaned = rows.filter("row_number is not null").drop("origin")
    when = broadcast_if_small(files)
    classified = stage(
        classify_json(cleaned, scope=("source_file",)).join(when, "source_file"), "classified"
    )
    accepted = classified.filter(F.col("reason_code").isNull())
    names = accepted.select(
        F.col("arrived_at").alias("load_order"), "source_file", "row_number", "city", "category"
    )
    cities = stage(extend_dimension(state["city_names"], names, "city"), "city_names")
    categories = stage(extend_dimension(state["category_names"], names, "category"), "category_names")
    rows = directory_rows(accepted, cities, categories, extra=("arrived_at",))

    # Per id: the record of the latest file wins; the first file dates a new id.
    order = F.struct(*ORDER)
    per_id = rows.groupBy("id").agg(
        F.max_by(F.struct(*VALUE_COLUMNS, "arrived_at"), order).alias("last"),
        F.min(order).alias("first"),
    )
    stored = state["directory"].select(*DIRECTORY_COLUMNS, F.lit(True).alias("__stored"))
    merged = stored.join(per_id, "id", "full")
    in_batch = F.col("last").isNotNull()
    was_stored = F.col("__stored").isNotNull()
    cols = [F.col("id")]
    for c in VALUE_COLUMNS:
        cols.append(F.when(in_batch, F.col("last." + c)).otherwise(F.col(c)).alias(c))
    cols += [
        F.when(was_stored, F.col("source")).otherwise(F.lit(rules.SOURCE_PAGES)).alias("source"),
        F.when(was_stored, F.col("created_at")).otherwise(F.col("first.arrived_at")).alias("created_at"),
        F.when(in_batch, F.col("last.arrived_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    ]
    directory = merged.select(*cols).select(*DIRECTORY_COLUMNS)

    # Ledger: one run per file, inserted when the id was new to that run.
    firsts = per_id.select("id", F.col("first.source_file").alias("first_file"))
    new_ids = state["directory"].select("id").distinct().withColumn("known", F.lit(True))
    acc = (
        accepted.select("source_file", "id")
        .join(firsts, "id")
        .join(new_ids, "id", "left")
    )
    inserted = F.col("known").isNull() & (F.col("first_file") == F.col("source_file"))
    per_file_acc = acc.groupBy("source_file").agg(
        F.count_if(inserted).alias("rows_inserted"),
        F.count_if(~inserted).alias("rows_updated"),
    )
    per_file_all = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason_code").isNotNull()).alias("rows_rejected"),
    )
    next_id = state["load_ledger"].agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"] + 1
    runs = (
        files.join(per_file_all, "source_file", "left")
        .join(per_file_acc, "source_file", "left")
        .join(totals, "source_file", "left")
    )
    runs = number_rows(runs, list(ORDER), start=next_id, name="id")
    ledger_rows = runs.select(
        F.col("id").cast("long"),
        F.lit(rules.SOURCE_PAGES).alias("source"),
        F.col("arrived_at").alias("started_at"),
        F.current_timestamp().alias("finished_at"),
        _count("rows_read").alias("rows_read"),
        _count("rows_inserted").alias("rows_inserted"),
        _count("rows_updated").alias("rows_updated"),
        _count("rows_rejected").alias("rows_rejected"),
        F.concat(
            F.lit("file "),
            F.col("source_file"),
            F.when(
                F.col("declared_total").isNotNull(),
                F.concat(F.lit("; declared total "), F.col("declared_total").cast("string")),
            ).otherwise(F.lit("; no declared total")),
        ).alias("notes"),
    ).select(*LEDGER_COLUMNS)
    loaded = files.select("source_file")
    tables = {
        "directory": directory,
        "city_names": cities,
        "category_names": categories,
        "reject_log": replace_journals(
            state["reject_log"], quarantine_rows(classified, F.col("arrived_at")), loaded
        ),
        "fix_log": replace_journals(state["fix_log"], fix_journal(classified, F.col("arrived_at")), loaded),
        "load_ledger": append_run_ledger(state["load_ledger"], ledger_rows),
    }
    batch_ids = per_id.select("id")
    return LoadOutcome(tables, lambda d: d.join(batch_ids, "id", "left_semi"))
