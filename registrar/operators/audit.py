"""Audit queries over the quarantine journal, the fix journal and the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.lists import ordered_join


def rejects_by_file(reject_log: DataFrame) -> DataFrame:
    """Quarantined rows per source file and reason code, repeats counted."""
    return (
        reject_log.groupBy("source_file", "reason_code")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        .orderBy("source_file", F.col("n_rows").desc())
    )


REJECTS_BY_FILE_SQL = """
SELECT source_file, reason_code, count(*) AS n_rows
FROM reject_log GROUP BY source_file, reason_code
ORDER BY source_file, n_rows DESC
"""


def file_filter_matches(file_filter: str):
    """An exact file name, or a LIKE pattern when it holds ``%`` (``_`` then is a wildcard)."""
    col = F.col("source_file")
    if "%" in file_filter:
        return col.like(file_filter)
    return col == file_filter


def reject_reason_summary(reject_log: DataFrame, file_filter: str = "page_%") -> DataFrame:
    """Quarantined rows per reason code for one file or pattern, with an example reason."""
    return (
        reject_log.filter(file_filter_matches(file_filter))
        .groupBy("reason_code")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), F.min("reason").alias("example"))
        .orderBy(F.col("n_rows").desc(), "reason_code")
    )


REJECT_REASON_SUMMARY_SQL = """
SELECT reason_code, count(*) AS n_rows, min(reason) AS example
FROM reject_log WHERE source_file LIKE 'page_%'
GROUP BY reason_code ORDER BY n_rows DESC, reason_code
"""


def _for_file(journal: DataFrame, file: str | None) -> DataFrame:
    return journal if file is None else journal.filter(F.col("source_file") == file)


def fix_summary(
    fix_log: DataFrame, file: str | None = None, by: tuple[str, ...] = ("fix_code", "field")
) -> DataFrame:
    """Fixes per code and field, or per ``by``, with the smallest old and new values as examples."""
    return (
        _for_file(fix_log, file)
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.min("old_value").alias("old_example"),
            F.min("new_value").alias("new_example"),
        )
        .orderBy(F.col("n").desc(), *by)
    )


FIX_SUMMARY_SQL = """
SELECT fix_code, field, count(*) AS n, min(old_value) AS old_example, min(new_value) AS new_example
FROM fix_log GROUP BY fix_code, field ORDER BY n DESC, fix_code, field
"""


def file_fix_counts(fix_log: DataFrame) -> DataFrame:
    """Fixes of each loaded file per code, whatever the field; the most frequent first."""
    counts = fix_log.groupBy("source_file", "fix_code").agg(F.count("*").alias("fixes"))
    return counts.orderBy("source_file", F.desc("fixes"), "fix_code")


FILE_FIX_COUNTS_SQL = """
SELECT source_file, fix_code, count(*) AS fixes
FROM fix_log GROUP BY source_file, fix_code ORDER BY source_file, fixes DESC, fix_code
"""


def fix_affected_ids(fix_log: DataFrame, file: str | None = None) -> DataFrame:
    """Per code and field: the number of fixes and the sorted distinct ids they touched."""
    rows = _for_file(fix_log, file)
    counts = rows.groupBy("fix_code", "field").agg(F.count(F.lit(1)).cast("long").alias("n"))
    ids = ordered_join(
        rows.filter(F.col("external_id").isNotNull()),
        ["fix_code", "field"],
        "external_id",
        "external_id",
        ", ",
        "ids",
        distinct=True,
    )
    joined = counts.join(ids, ["fix_code", "field"], "left")
    return joined.select("fix_code", "field", "n", F.coalesce(F.col("ids"), F.lit("")).alias("ids"))


FIX_AFFECTED_IDS_SQL = """
WITH c AS (SELECT fix_code, field, count(*) AS n FROM fix_log GROUP BY fix_code, field),
i AS (
  SELECT fix_code, field, string_agg(external_id, ', ' ORDER BY external_id) AS ids
  FROM (SELECT DISTINCT fix_code, field, external_id FROM fix_log WHERE external_id IS NOT NULL)
  GROUP BY fix_code, field
)
SELECT c.fix_code, c.field, c.n, coalesce(i.ids, '') AS ids
FROM c LEFT JOIN i ON c.fix_code IS NOT DISTINCT FROM i.fix_code AND c.field IS NOT DISTINCT FROM i.field
"""


def first_file(journal: DataFrame) -> str | None:
    """The smallest source_file of a journal, the default file of the listings."""
    return journal.agg(F.min("source_file")).first()[0]


def reject_listing(reject_log: DataFrame, file: str) -> DataFrame:
    """Quarantined rows of one file in row order, for review."""
    return (
        reject_log.filter(F.col("source_file") == file)
        .select("row_number", "external_id", "reason_code", "reason")
        .orderBy(
            F.col("row_number").asc_nulls_last(),
            F.col("external_id").asc_nulls_last(),
            F.col("reason_code").asc_nulls_last(),
        )
    )


REJECT_LISTING_SQL = """
SELECT row_number, external_id, reason_code, reason FROM reject_log
WHERE source_file = (SELECT min(source_file) FROM reject_log)
ORDER BY row_number NULLS LAST, external_id NULLS LAST, reason_code NULLS LAST
"""


def fix_listing(fix_log: DataFrame, file: str) -> DataFrame:
    """Journaled fixes of one file by fix code and company id."""
    return (
        fix_log.filter(F.col("source_file") == file)
        .orderBy(
            F.col("fix_code").asc_nulls_last(),
            F.col("external_id").asc_nulls_last(),
            F.col("row_number").asc_nulls_last(),
            F.col("fix_index").asc_nulls_last(),
        )
        .select("external_id", "field", "fix_code", "old_value", "new_value")
    )


FIX_LISTING_SQL = """
SELECT external_id, field, fix_code, old_value, new_value FROM fix_log
WHERE source_file = (SELECT min(source_file) FROM fix_log)
ORDER BY fix_code NULLS LAST, external_id NULLS LAST, row_number NULLS LAST, fix_index NULLS LAST
"""


def run_listing(load_ledger: DataFrame) -> DataFrame:
    """Every load run in id order, stopped runs included."""
    return load_ledger.select(
        "id",
        "source",
        "rows_read",
        "rows_inserted",
        "rows_updated",
        "rows_rejected",
        "notes",
        F.col("finished_at").isNull().alias("stopped"),
    ).orderBy("id")


RUN_LISTING_SQL = """
SELECT id, source, rows_read, rows_inserted, rows_updated, rows_rejected, notes,
       finished_at IS NULL AS stopped
FROM load_ledger ORDER BY id
"""
