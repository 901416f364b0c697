"""Quarantine and fix journals, warnings, source replacement and profiles, with rows written by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from registrar.operators import journals, profiling
from registrar.operators.cleaning import clean_records
from registrar.operators.validation import classify_feed, classify_json
from tests.helpers import aliases, raw_records

NOW = datetime(2026, 6, 1)
IDS = [f"c_{n:010d}" for n in range(10)]
# Made-up records: the first two are accepted, each other one breaks a rule.
RECORDS = [
    {"id": IDS[1], "name": " Чайная  «А» ", "city": "мск", "address": "д. 1", "rating": "4,5", "site": "нет", "phone": "12"},
    {"id": IDS[2], "name": "Пекарня", "site": "pekarnya", "phone": "+7 (900) 000-00-12"},
    {"id": "x", "name": "Б"},
    {"id": IDS[3], "name": " "},
    {"id": IDS[4], "name": "В", "rating": "6"},
    {"id": IDS[5], "name": "Г", "reviews_count": "-1"},
    {"id": IDS[1], "name": "Д"},
    {"id": IDS[6], "name": "чайная а", "city": "Москва", "address": "Д 1"},
]


def test_page_journals(spark):
    judged = classify_json(clean_records(raw_records(spark, RECORDS), aliases(spark)))
    rejected = {r.row_number: r for r in journals.quarantine_rows(judged, NOW).collect()}
    assert {n: (r.external_id, r.reason_code, r.twin_id) for n, r in rejected.items()} == {
        3: ("x", "BAD_ID", None),
        4: (IDS[3], "MISSING_NAME", None),
        5: (IDS[4], "BAD_RATING", None),
        6: (IDS[5], "BAD_REVIEWS_COUNT", None),
        7: (IDS[1], "DUPLICATE_ID_IN_SOURCE", None),
        8: (IDS[6], "DUPLICATE_COMPANY", IDS[1]),
    }
    assert all(r.source_file == "page_1.json" and r.raw == "{}" and r.created_at == NOW for r in rejected.values())
    assert '"6"' in rejected[5].reason
    fixes = sorted(tuple(r)[1:] for r in journals.fix_journal(judged, NOW).collect())
    assert fixes == [
        (1, 0, IDS[1], "name", "WHITESPACE_TRIMMED", " Чайная  «А» ", "Чайная «А»", NOW),
        (1, 1, IDS[1], "city", "CITY_CANONICALIZED", "мск", "Москва", NOW),
        (1, 2, IDS[1], "rating", "DECIMAL_COMMA_FIXED", "4,5", "4.5", NOW),
        (1, 3, IDS[1], "site", "PLACEHOLDER_TO_NULL", "нет", None, NOW),
        (2, 0, IDS[2], "site", "PLACEHOLDER_TO_NULL", "pekarnya", None, NOW),
    ]


def judged_feed(spark, directory):
    cleaned = clean_records(raw_records(spark, RECORDS).withColumn("all_blank", F.lit(False)), aliases(spark))
    return classify_feed(cleaned, directory)


def test_value_profiles(spark):
    raw = raw_records(spark, RECORDS)
    counts = {(r.field, r.value): r.n for r in profiling.feed_value_frequencies(raw).collect()}
    assert counts[("id", IDS[1])] == 2 and counts[("city", None)] == 6 and counts[("rating", "6")] == 1
    assert sum(n for (field, _), n in counts.items() if field == "site") == len(RECORDS)
    distinct = {r.field: (r.approx_distinct, r.n_null) for r in profiling.feed_distinct_values_approx(raw).collect()}
    assert distinct["city"] == (2, 6) and distinct["id"] == (7, 0)
