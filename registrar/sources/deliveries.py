"""Deliveries: files as raw bytes, judged before they reach the landing tables.

A load reads all landed files or none, so a broken file must not land. What
lands here can be read by the page and feed readers without failing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.sources.feeds import has_bad_quotes, split_records
from registrar.sources.pages import with_page
from registrar.sources.tables import spread_files

VERDICT_COLUMNS = ("delivery_id", "file_name", "kind", "fault", "records", "status")


def _kind() -> Column:
    name = F.col("file_name")
    return (
        F.when(name.rlike(rules.PAGE_FILE_PATTERN), "page").when(name.rlike(rules.FEED_FILE_PATTERN), "feed").otherwise("other")
    )


def _is_page() -> Column:
    """Whether a valid body is an object whose ``items`` is an array, null or absent.

    Of repeated members the last counts.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("body"), "$.items", "variant"))
    listed = F.col("doc.items").isNotNull() | F.coalesce(kind == "VOID", F.lit(True))
    return F.json_object_keys("body").isNotNull() & listed


def judge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery with its ``kind``, ``fault`` and number of ``records``, but without its content.

    The first fault that applies is named: ``NOT_UTF8``; ``BAD_PAGE`` for a
    page that is not exactly one JSON object with an array of items, or none;
    ``BAD_QUOTES`` for a feed whose quotes do not enclose whole fields. Files
    of other kinds have no fault and no records. A delivery without content
    counts as empty.
    """
    text = F.coalesce(F.col("content").cast("string"), F.lit(""))
    read = spread_files(deliveries).select("delivery_id", "file_name", "delivered_at", _kind().alias("kind"), text.alias("body"))
    read = read.select("*", F.is_valid_utf8("body").alias("utf8"))
    page, feed = (F.col("utf8") & (F.col("kind") == kind) for kind in ("page", "feed"))
    read = with_page(read, page)
    fault = (
        F.when(F.col("kind") == "other", None)
        .when(~F.col("utf8"), rules.NOT_UTF8)
        .when(page & ~(F.col("valid") & _is_page()), rules.BAD_PAGE)
        .when(feed & has_bad_quotes(F.col("body")), rules.BAD_QUOTES)
    )
    read = read.select("*", fault.alias("fault"))
    records = (
        F.when(F.col("fault").isNotNull(), 0)
        .when(page, F.coalesce(F.size("doc.items"), F.lit(0)))
        .when(feed, F.greatest(F.size(split_records(F.col("body"))) - 1, F.lit(0)))
        .otherwise(0)
    )
    return read.select("delivery_id", "file_name", "delivered_at", "kind", "fault", records.cast("long").alias("records"))


def sort_deliveries(deliveries: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """Tables to publish: landed ``page_files`` and ``feed_files``, ``broken_files``, and all ``deliveries``.

    The latest faultless delivery of a name lands and earlier ones are
    superseded; a broken one never displaces a faultless one. Broken files keep
    their bytes and name their fault. ``deliveries`` has one verdict for each,
    with its ``status``: landed, superseded, broken or ignored.
    """
    judged = stage(judge_deliveries(deliveries), "judged")
    sound = judged.filter("kind <> 'other' and fault is null")
    latest = sound.groupBy("file_name").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("last"))
    latest = latest.select("last.delivery_id", F.lit(True).alias("last"))
    status = (
        F.when(F.col("kind") == "other", "ignored")
        .when(F.col("fault").isNotNull(), "broken")
        .when(F.col("last"), "landed")
        .otherwise("superseded")
    )
    verdicts = stage(judged.join(latest, "delivery_id", "left").select("*", status.alias("status")), "verdicts")
    kept = verdicts.filter("status in ('landed', 'broken')").select("delivery_id", "kind", "fault", "status")
    files = deliveries.join(kept, "delivery_id")

    def landed(kind: str) -> DataFrame:
        body = F.coalesce(F.col("content").cast("string"), F.lit("")).alias("body")
        return files.filter((F.col("kind") == kind) & (F.col("status") == "landed")).select(
            "file_name", body, F.col("delivered_at").alias("arrived_at")
        )

    return {
        "page_files": landed("page"),
        "feed_files": landed("feed"),
        "broken_files": files.filter("status = 'broken'").select("delivery_id", "file_name", "content", "delivered_at", "fault"),
        "deliveries": verdicts.select(*VERDICT_COLUMNS),
    }
