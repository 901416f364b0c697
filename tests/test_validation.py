"""First-failing-rule order of both loaders, and who claims ids and keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from registrar.operators.cleaning import clean_records
from registrar.operators.validation import classify_feed, classify_json
from tests.helpers import aliases, raw_records

# Companies and stored rows in this module are made up for the tests.
GOOD = dict(name="ООО «Альфа»", city="Москва", address="ул. Мира, д. 1", rating="4.5", reviews_count="3")


def rec(n, file="page_1.json", **kw):
    r = dict(GOOD, id=f"c_{n:010d}", row_number=n, source_file=file)
    r.update(kw)
    return r


def verdicts(df):
    return {(r.source_file, r.row_number): (r.reason_code, r.twin_id) for r in df.collect()}


def directory(spark, rows):
    schema = (
        "id string, name string, category_id bigint, city_id bigint, address string, rating decimal(2,1), "
        "reviews_count int, site string, phone string, phone_norm string, dedup_key string, source string, "
        "source_file string, created_at timestamp, updated_at timestamp"
    )
    t = datetime(2025, 1, 1)
    data = [
        (r["id"], r.get("name", "x"), None, None, None, None, 0, r.get("site"), r.get("phone"),
         r.get("phone_norm"), r.get("dedup_key"), r.get("source", "json_pages"), "f", t, t)
        for r in rows
    ]
    return spark.createDataFrame(data, schema)


def test_json_rule_order(spark):
    rows = [
        rec(1, id="bad", name=None, rating="9"),
        rec(2, name=None, rating="9"),
        rec(3, rating="9", reviews_count="x"),
        rec(4, reviews_count="x"),
        rec(5, address="ул. Мира, д. 5"),
        rec(5, file="page_2.json", rating="9"),
        rec(5, file="page_3.json", address="ул. Мира, д. 6"),
        rec(6, name="ООО Альфа"),
        rec(7, name="Альфа", address="ул. Мира д. 1"),
    ]
    # Record 6 repeats record 1's company but record 1 is rejected, so 6 claims the key.
    rows[7]["address"] = "ул. Мира, д. 1"
    cleaned = clean_records(raw_records(spark, rows), aliases(spark))
    v = verdicts(classify_json(cleaned))
    assert v[("page_1.json", 1)] == ("BAD_ID", None)
    assert v[("page_1.json", 2)] == ("MISSING_NAME", None)
    assert v[("page_1.json", 3)] == ("BAD_RATING", None)
    assert v[("page_1.json", 4)] == ("BAD_REVIEWS_COUNT", None)
    assert v[("page_1.json", 5)] == (None, None)
    assert v[("page_2.json", 5)] == ("BAD_RATING", None)
    assert v[("page_3.json", 5)] == ("DUPLICATE_ID_IN_SOURCE", None)
    assert v[("page_1.json", 6)] == (None, None)
    assert v[("page_1.json", 7)] == ("DUPLICATE_COMPANY", "c_0000000006")


def test_json_claim_kept_by_company_duplicate(spark):
    rows = [
        rec(1),
        rec(2, name="ООО Альфа"),
        rec(2, file="page_2.json", address="другой адрес"),
    ]
    cleaned = clean_records(raw_records(spark, rows), aliases(spark))
    v = verdicts(classify_json(cleaned))
    assert v[("page_1.json", 2)] == ("DUPLICATE_COMPANY", "c_0000000001")
    assert v[("page_2.json", 2)] == ("DUPLICATE_ID_IN_SOURCE", None)


def feed_rows(spark, rows):
    raw = raw_records(spark, rows).withColumn(
        "all_blank",
        F.forall(F.array(*[F.coalesce(F.trim(F.col(c)), F.lit("")) for c in
                           ("id", "name", "category", "city", "address", "rating", "reviews_count", "site", "phone")]),
                 lambda x: x == ""),
    )
    return clean_records(raw, aliases(spark))


def test_feed_rule_order(spark):
    f = "review_1.csv"
    rows = [
        dict(source_file=f, row_number=2),
        rec(3, file=f, id=None),
        rec(4, file=f, id="x_4"),
        rec(5, file=f, name=None),
        rec(5, file=f, row_number=6),
        rec(7, file=f, category="москва", city="ул. Мира, д. 1"),
        rec(8, file=f, category="москва", city=""),
        rec(9, file=f, rating="abc"),
        rec(10, file=f, reviews_count="-1"),
        rec(11, file=f, name="Beta"),
        rec(12, file=f, name="Gamma"),
        rec(13, file=f, name="Delta"),
        rec(14, file=f, name="Delta!"),
    ]
    cleaned = feed_rows(spark, rows)
    base = directory(spark, [
        {"id": "c_0000000011"},
        {"id": "c_0000000099", "dedup_key": "gamma|москва|улмирад1"},
        {"id": "c_0000000098", "dedup_key": "gamma|москва|улмирад1"},
        {"id": "c_0000000013", "source": "review_csv"},
    ])
    v = verdicts(classify_feed(cleaned, base))
    assert v[(f, 2)][0] == "EMPTY_ROW"
    assert v[(f, 3)][0] == "MISSING_ID"
    assert v[(f, 4)][0] == "BAD_ID"
    assert v[(f, 5)][0] == "MISSING_NAME"
    assert v[(f, 6)][0] == "DUPLICATE_ID_IN_FILE"
    assert v[(f, 7)][0] == "COLUMN_SHIFT"
    assert v[(f, 8)][0] == "COLUMN_SHIFT"
    assert v[(f, 9)][0] == "BAD_RATING"
    assert v[(f, 10)][0] == "BAD_REVIEWS_COUNT"
    assert v[(f, 11)][0] == "ALREADY_IN_DB"
    assert v[(f, 12)] == ("DUPLICATE_COMPANY", "c_0000000098")
    assert v[(f, 13)] == (None, None)
    assert v[(f, 14)] == ("DUPLICATE_COMPANY", "c_0000000013")
