"""End-to-end loads: read, clean, validate, quarantine, journal, merge, ledger, publish.

A load is planned as DataFrames over the current state, staged once at the
classified records (the frame every output derives from), written as a new
version and committed with its ledger row. A failure anywhere before the
commit leaves the published state untouched; rerunning on the same inputs
publishes the same tables apart from timestamps and the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.operators.cleaning import clean_records, for_load
from registrar.operators.dimensions import extend_dimension
from registrar.operators.journals import (
    append_run_ledger,
    fix_journal,
    ledger_row,
    load_warnings,
    quarantine_rows,
    replace_journals,
)
from registrar.operators.joins import attach_row, broadcast_if_small, left_join_nullable
from registrar.operators.matching import flag_contact_collisions
from registrar.operators.merge import directory_rows, replace_source, upsert_companies
from registrar.operators.validation import check_constraints, classify_feed, classify_json, of_feed
from registrar.sources.feeds import header_verdicts, records_and_headers
from registrar.sources.pages import first_total, is_page_file, items_and_totals, parsed_pages, require_page_files
from registrar.sources.store import STATE_TABLES, DirectoryStore

Stage = Callable[[DataFrame, str], DataFrame]


@dataclass
class LoadOutcome:
    """The tables a load would publish, and how to pick the directory rows that it writes."""

    tables: dict[str, DataFrame]
    written: Callable[[DataFrame], DataFrame]


def accepted_names(accepted: DataFrame) -> DataFrame:
    return accepted.select(F.lit(0).alias("load_order"), "source_file", "row_number", "city", "category")


def plan_page_load(
    state: dict[str, DataFrame],
    page_files: DataFrame,
    aliases: DataFrame,
    run_ts: datetime,
    end_ts: datetime,
    stage: Stage,
) -> LoadOutcome:
    """Plan a JSON page load on ``state``; upserts accepted records by id.

    Every page is parsed once: the staged records carry the declared totals.
    The directory is written once, because its counts come from ids alone.
    """
    require_page_files(page_files)
    cleaned = stage(for_load(clean_records(items_and_totals(parsed_pages(page_files)), aliases)), "cleaned")
    records = cleaned.filter("row_number is not null").drop("origin")
    classified = stage(classify_json(records), "classified")
    accepted = classified.filter(F.col("reason_code").isNull())
    names = accepted_names(accepted)
    cities = stage(extend_dimension(state["city_names"], names, "city"), "city_names")
    categories = stage(extend_dimension(state["category_names"], names, "category"), "category_names")
    batch = directory_rows(accepted, cities, categories)
    loaded = page_files.filter(is_page_file(F.col("file_name"))).select(F.col("file_name").alias("source_file"))
    known = accepted.select("id").join(state["directory"].select("id"), "id", "left_semi")
    counts = attach_row(
        attach_row(
            classified.agg(F.count_if(F.col("reason_code").isNotNull()).alias("rows_rejected")),
            known.agg(F.count("*").alias("rows_updated")),
        ),
        first_total(cleaned),
    )
    counts = counts.withColumns(
        {
            "rows_read": F.col("items_read"),
            "rows_inserted": F.col("items_read") - F.col("rows_rejected") - F.col("rows_updated"),
        }
    )
    notes = F.concat(
        F.coalesce(
            F.concat(F.lit("declared total "), F.col("declared_total").cast("string"), F.lit(" in "), F.col("declared_in")),
            F.lit("no declared total"),
        ),
        F.lit("; items read "),
        F.col("rows_read").cast("string"),
    )
    row = ledger_row(state["load_ledger"], counts, rules.SOURCE_PAGES, run_ts, end_ts, notes)
    tables = {
        "directory": upsert_companies(state["directory"], batch, run_ts).drop("action"),
        "city_names": cities,
        "category_names": categories,
        "reject_log": replace_journals(state["reject_log"], quarantine_rows(classified, run_ts), loaded),
        "fix_log": replace_journals(state["fix_log"], fix_journal(classified, run_ts), loaded),
        "load_ledger": append_run_ledger(state["load_ledger"], row),
    }
    return LoadOutcome(tables, lambda d: d.join(accepted.select("id"), "id", "left_semi"))


def plan_feed_load(
    state: dict[str, DataFrame],
    feed_files: DataFrame,
    aliases: DataFrame,
    run_ts: datetime,
    end_ts: datetime,
    stage: Stage,
    by_file: bool = False,
) -> LoadOutcome:
    """Plan a CSV feed load on ``state``; replaces the feed source's companies.

    With ``by_file`` it replaces only those that files of the same names
    loaded before; companies of other feed files stay, and count as stored.
    Every feed is parsed once: the staged records include the headers.
    """
    directory, replaced = state["directory"], of_feed()
    loaded = feed_files.select(F.col("file_name").alias("source_file"))
    if by_file:
        landed = loaded.distinct().withColumn("landed", F.lit(True))
        directory = left_join_nullable(directory, broadcast_if_small(landed), "source_file")
        replaced = of_feed() & F.col("landed").isNotNull()
    cleaned = stage(for_load(clean_records(records_and_headers(feed_files), aliases)), "cleaned")
    headers = cleaned.filter(F.col("origin").isNotNull())
    headers = stage(
        header_verdicts(headers.select(F.col("source_file").alias("file_name"), F.col("origin").alias("header"))), "headers"
    )
    records = cleaned.filter("row_number > 1").drop("origin")
    classified = stage(classify_feed(records, directory, replaced), "classified")
    accepted = classified.filter(F.col("reason_code").isNull())
    names = accepted_names(accepted)
    cities = stage(extend_dimension(state["city_names"], names, "city"), "city_names")
    categories = stage(extend_dimension(state["category_names"], names, "category"), "category_names")
    batch = directory_rows(accepted, cities, categories)
    counts = attach_row(
        classified.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("reason_code").isNull()).alias("rows_inserted"),
            F.lit(0).alias("rows_updated"),
            F.count_if(F.col("reason_code").isNotNull()).alias("rows_rejected"),
            F.count_if(F.col("reason_code") == rules.ALREADY_IN_DB).alias("id_matches"),
        ),
        headers.agg(F.count_if(~F.col("ok")).alias("bad_headers")),
    )
    notes = F.concat(
        F.col("id_matches").cast("string"),
        F.lit(" ids already stored; "),
        F.col("bad_headers").cast("string"),
        F.lit(" files with unexpected headers"),
    )
    row = ledger_row(state["load_ledger"], counts, rules.SOURCE_FEED, run_ts, end_ts, notes)
    tables = {
        "directory": replace_source(directory, batch, run_ts, replaced=replaced),
        "city_names": cities,
        "category_names": categories,
        "reject_log": replace_journals(state["reject_log"], quarantine_rows(classified, run_ts), loaded),
        "fix_log": replace_journals(state["fix_log"], fix_journal(classified, run_ts), loaded),
        "load_ledger": append_run_ledger(state["load_ledger"], row),
        "load_warnings": load_warnings(classified, flag_contact_collisions(accepted, directory, replaced)),
        "feed_headers": headers,
    }
    return LoadOutcome(tables, lambda d: d.join(accepted.select("id"), "id", "left_semi"))


def initial_state(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The state tables a load starts from, taken from a dict of stored tables."""
    return {name: tables[name] for name in STATE_TABLES}


def run_load(
    store: DirectoryStore,
    state: dict[str, DataFrame],
    planner,
    inputs: DataFrame,
    aliases: DataFrame,
    run_ts: datetime | None = None,
    end_ts: datetime | None = None,
) -> tuple[int, dict[str, DataFrame]]:
    """Plan, write and commit one load; returns the version and its published tables.

    Intermediate tables are staged inside the attempt's folder; the ledger is
    written after every other table (its finished_at, unless given, is the
    time it is written), and the commit record after that. Nothing is visible
    to readers before the commit.
    """
    run_ts = run_ts or datetime.now()
    finished = end_ts if end_ts is not None else F.current_timestamp()
    attempt = store.begin()
    outcome = planner(state, inputs, aliases, run_ts, finished, attempt.stage)
    ordered = {k: v for k, v in outcome.tables.items() if k != "load_ledger"}
    ordered["load_ledger"] = outcome.tables["load_ledger"]
    attempt.write(ordered)
    published = attempt.read(("directory", "city_names", "category_names"))
    guard_constraints(state, published, outcome.written(published["directory"]))
    version = attempt.commit()
    return version, store.read()


class ConstraintViolation(RuntimeError):
    """A load would publish rows that break the declared table rules."""


def guard_constraints(
    before: dict[str, DataFrame], after: dict[str, DataFrame], written: DataFrame
) -> None:
    """Refuse to publish when the rows a load writes break a declared table rule.

    ``written`` holds the directory rows this load inserts or overwrites;
    they are checked against the new dimensions, and the new dimensions
    against the old ones. Violations already present in untouched stored rows
    are reported by the constraint audit but do not block later loads. Any
    violation a load would add stops it before its commit, so nothing of it
    becomes visible.
    """
    new = check_constraints(written, after["city_names"], after["category_names"])
    old_dims = check_constraints(written.limit(0), before["city_names"], before["category_names"])
    added = new.exceptAll(old_dims).limit(20).collect()
    if added:
        found = ", ".join(f"{r.table_name}.{r.check}={r.row_ref}" for r in added)
        raise ConstraintViolation(f"the load would add constraint violations: {found}")


def last_ledger_row(tables: dict[str, DataFrame]) -> DataFrame:
    """The newest ledger row of a published version."""
    ledger = tables["load_ledger"]
    newest = ledger.agg(F.max("id").alias("id"))
    return ledger.join(newest, "id", "left_semi")
