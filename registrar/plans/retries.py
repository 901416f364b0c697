"""Loading the quarantine journal again: rejected records that pass today's rules become companies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.functions.text import trim_whitespace
from registrar.operators.cleaning import clean_records
from registrar.operators.dimensions import extend_dimension
from registrar.operators.journals import append_run_ledger, fix_journal, ledger_row
from registrar.operators.merge import DIRECTORY_COLUMNS, directory_rows
from registrar.operators.numbering import number_rows
from registrar.operators.validation import classify_feed
from registrar.plans.loads import LoadOutcome, Stage, accepted_names
from registrar.sources.pages import accept_repeated_members, before_zero, ends_in_zero, item_fields

RECORD = ("source_file", "row_number", "raw")


def quarantined_records(reject_log: DataFrame) -> DataFrame:
    """Each distinct record of the journal once, in its order, with the nine fields as text.

    ``row_number`` counts the records; ``origin`` says where each came from.
    """
    accept_repeated_members(reject_log)
    records = number_rows(reject_log.select(*RECORD).distinct(), list(RECORD), name="seq")
    parsed = records.select("*", F.try_parse_json(before_zero(F.col("raw"))).alias("parsed"))
    item = F.when(ends_in_zero(F.col("parsed")), F.variant_get("parsed", "$[0]", "variant"))
    fields = parsed.select("*", item.alias("item")).select(
        F.struct(*RECORD).alias("origin"), F.col("seq").cast("long").alias("row_number"), "raw", *item_fields(F.col("item"))
    )
    blank = F.forall(F.array(*rules.FEED_COLUMNS), lambda x: F.coalesce(trim_whitespace(x) == "", F.lit(True)))
    return fields.select("*", F.lit("").alias("source_file"), blank.alias("all_blank"))


def plan_retry(
    state: dict[str, DataFrame],
    reject_log: DataFrame,
    aliases: DataFrame,
    run_ts: datetime,
    end_ts: datetime,
    stage: Stage,
) -> LoadOutcome:
    """Judge all quarantined records as one feed batch against every stored company.

    Accepted records become companies and leave the journal; nothing stored is
    overwritten. The table ``retried_records`` has the verdict on each record.
    """
    cleaned = stage(clean_records(quarantined_records(reject_log), aliases), "cleaned")
    judged = stage(classify_feed(cleaned, state["directory"], replaced=F.lit(False)), "classified")
    accepted = judged.filter(F.col("reason_code").isNull())
    names = accepted_names(accepted)
    cities = stage(extend_dimension(state["city_names"], names, "city"), "city_names")
    categories = stage(extend_dimension(state["category_names"], names, "category"), "category_names")
    judged = judged.withColumns({c: F.col("origin." + c) for c in ("source_file", "row_number")})
    accepted = judged.filter(F.col("reason_code").isNull())
    from_pages = F.startswith(F.col("source_file"), F.lit("page_"))
    now = F.lit(run_ts).cast("timestamp")
    added = directory_rows(accepted, cities, categories).select(
        "*",
        F.when(from_pages, rules.SOURCE_PAGES).otherwise(rules.SOURCE_FEED).alias("source"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    same = [reject_log[c].eqNullSafe(F.col("loaded." + c)) for c in RECORD]
    remaining = reject_log.join(accepted.select(*RECORD).alias("loaded"), same, "left_anti")
    counts = judged.agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("reason_code").isNull()).alias("rows_inserted"),
        F.lit(0).alias("rows_updated"),
        F.count_if(F.col("reason_code").isNotNull()).alias("rows_rejected"),
    )
    row = ledger_row(state["load_ledger"], counts, rules.SOURCE_RETRY, run_ts, end_ts, F.lit("quarantined records tried again"))
    tables = {
        "directory": state["directory"].select(*DIRECTORY_COLUMNS).unionByName(added.select(*DIRECTORY_COLUMNS)),
        "city_names": cities,
        "category_names": categories,
        "reject_log": remaining,
        "fix_log": state["fix_log"].unionByName(fix_journal(judged, run_ts), allowMissingColumns=True),
        "load_ledger": append_run_ledger(state["load_ledger"], row),
        "retried_records": judged.select(*RECORD, "external_id", "reason_code", "twin_id"),
    }
    return LoadOutcome(tables, lambda d: d.join(accepted.select("id"), "id", "left_semi"))
