"""Audit journals of a load: quarantine rows, fix rows, warnings and the run ledger.

Every rejected record and every change to an accepted record stays queryable
after the load. Journals of re-loaded files are replaced, not appended to, so
a rerun never inflates them; the ledger only ever grows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.operators.joins import attach_row, broadcast_if_small

REJECT_COLUMNS = (
    "source_file", "row_number", "external_id", "reason_code", "reason", "twin_id", "raw",
    "created_at",
)
FIX_COLUMNS = (
    "source_file", "row_number", "fix_index", "external_id", "field", "fix_code", "old_value",
    "new_value", "created_at",
)
LEDGER_COLUMNS = (
    "id", "source", "started_at", "finished_at", "rows_read", "rows_inserted", "rows_updated",
    "rows_rejected", "notes",
)
WARNING_COLUMNS = (
    "source_file", "row_number", "external_id", "field", "warning_code", "value", "twin_id",
)


def _ts(value: datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), F.coalesce(c, F.lit("")), F.lit('"'))


def reject_reason() -> Column:
    """A readable explanation of a reject code, naming the offending value."""
    code = F.col("reason_code")
    return (
        F.when(code == rules.EMPTY_ROW, F.lit("every field of the record is empty"))
        .when(code == rules.MISSING_ID, F.lit("the record has no id"))
        .when(
            code == rules.BAD_ID,
            F.concat(F.lit("id is missing or not c_ and ten digits: "), _quoted(F.col("id"))),
        )
        .when(code == rules.MISSING_NAME, F.lit("the company name is empty"))
        .when(
            code == rules.BAD_RATING,
            F.concat(F.lit("rating is not a number from 0 to 5: "), _quoted(F.col("raw_rating"))),
        )
        .when(
            code == rules.BAD_REVIEWS_COUNT,
            F.concat(
                F.lit("reviews_count is not a non-negative integer: "),
                _quoted(F.col("raw_reviews_count")),
            ),
        )
        .when(
            code == rules.DUPLICATE_ID_IN_SOURCE,
            F.concat(F.lit("id "), F.col("id"), F.lit(" already appeared earlier in the page batch")),
        )
        .when(
            code == rules.DUPLICATE_ID_IN_FILE,
            F.concat(F.lit("id "), F.col("id"), F.lit(" already appeared earlier in the feed")),
        )
        .when(
            code == rules.COLUMN_SHIFT,
            F.concat(
                F.lit("columns look shifted: category "),
                _quoted(F.col("category")),
                F.lit(" is a city while city "),
                _quoted(F.col("raw_city")),
                F.lit(" is not"),
            ),
        )
        .when(
            code == rules.ALREADY_IN_DB,
            F.concat(F.lit("id "), F.col("id"), F.lit(" is already stored by another source")),
        )
        .when(
            code == rules.DUPLICATE_COMPANY,
            F.concat(F.lit("same company as "), F.coalesce(F.col("twin_id"), F.lit("?")),
                     F.lit(" (name, city and address match)")),
        )
        .otherwise(code)
    )


def quarantine_rows(classified: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """One journal row per rejected record: position, code, reason, original record."""
    rejected = classified.filter(F.col("reason_code").isNotNull())
    return rejected.select(
        "source_file",
        F.col("row_number").cast("long"),
        "external_id",
        "reason_code",
        reject_reason().alias("reason"),
        "twin_id",
        "raw",
        _ts(run_ts).alias("created_at"),
    )


def fix_journal(classified: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """One journal row per change made to an accepted record, in journal order."""
    accepted = classified.filter(F.col("reason_code").isNull())
    exploded = accepted.select(
        "source_file",
        "row_number",
        "external_id",
        _ts(run_ts).alias("__created"),
        F.posexplode("fixes").alias("fix_index", "f"),
    )
    return exploded.select(
        "source_file",
        F.col("row_number").cast("long"),
        F.col("fix_index").cast("int"),
        "external_id",
        F.col("f.field").alias("field"),
        F.col("f.fix_code").alias("fix_code"),
        F.col("f.old_value").alias("old_value"),
        F.col("f.new_value").alias("new_value"),
        F.col("__created").alias("created_at"),
    )


def replace_journals(journal: DataFrame, new_rows: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Keep journal rows of files not loaded now, exactly as stored, and add this run's rows.

    ``loaded_files`` has one column, source_file. Rows of loaded files go even
    when the file is clean now. Kept rows missing a new column get NULL.
    """
    files = broadcast_if_small(loaded_files.select("source_file").distinct())
    kept = journal.join(files, "source_file", "left_anti")
    return kept.unionByName(new_rows, allowMissingColumns=True).select(*new_rows.columns)


def load_warnings(classified_feed: DataFrame, collisions: DataFrame) -> DataFrame:
    """Non-fatal findings of a feed load: invalid sites, malformed phones, shared contacts.

    Format warnings cover accepted records and those rejected only as already
    stored or as a repeated company. Every warning is returned.
    """
    eligible = classified_feed.filter(
        F.col("reason_code").isNull()
        | F.col("reason_code").isin(rules.ALREADY_IN_DB, rules.DUPLICATE_COMPANY)
    )
    formats = eligible.select(
        "source_file",
        "row_number",
        "external_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(
                        F.col("site_warning").isNotNull(),
                        F.struct(
                            F.lit("site").alias("field"),
                            F.col("site_warning").alias("warning_code"),
                            F.col("site_candidate").alias("value"),
                        ),
                    ),
                    F.when(
                        F.col("phone_warning").isNotNull(),
                        F.struct(
                            F.lit("phone").alias("field"),
                            F.col("phone_warning").alias("warning_code"),
                            F.col("phone").alias("value"),
                        ),
                    ),
                )
            )
        ).alias("w"),
    ).select(
        "source_file", "row_number", "external_id", "w.*", F.lit(None).cast("string").alias("twin_id")
    )
    shared = collisions.select(
        "source_file",
        "row_number",
        "external_id",
        F.when(F.col("warning_code") == rules.SHARED_PHONE, F.lit("phone"))
        .otherwise(F.lit("site"))
        .alias("field"),
        "warning_code",
        "value",
        "twin_id",
    )
    return formats.unionByName(shared).select(*WARNING_COLUMNS)


def ledger_row(
    ledger: DataFrame,
    counts: DataFrame,
    source: str,
    run_ts: datetime | Column,
    end_ts: datetime | Column,
    notes: Column,
) -> DataFrame:
    """One new ledger row; id continues from the ledger's largest id.

    ``counts`` is a one-row frame with rows_read, rows_inserted, rows_updated
    and rows_rejected (plus whatever ``notes`` refers to).
    """
    next_id = ledger.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("long").alias("id"))
    return attach_row(next_id, counts).select(
        "id",
        F.lit(source).alias("source"),
        _ts(run_ts).alias("started_at"),
        _ts(end_ts).alias("finished_at"),
        *[F.col(c).cast("long").alias(c) for c in LEDGER_COLUMNS[4:8]],
        notes.alias("notes"),
    )


def append_run_ledger(ledger: DataFrame, new_row: DataFrame) -> DataFrame:
    """Every stored run unchanged, plus the new one."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(new_row.select(*LEDGER_COLUMNS))
