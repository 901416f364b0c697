"""Valid input at the limits of the readers, versions of the store, and search statistics."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from registrar import jobs
from registrar.operators.search import search_match_totals
from registrar.sources.feeds import read_csv_feed, records_and_headers
from registrar.sources.pages import page_file_validation, read_json_pages
from registrar.sources.store import DirectoryStore, StaleAttemptError

SCHEMA = "file_name string, body string"


def test_long_quoted_fields_and_line_separators(spark):
    long = 'x""y,\n' * 40_000
    body = f'id,name,comment\r\n1,"{long}",a b\x85c\r\n2,' + '"",' * 5_000 + "end"
    rows = read_csv_feed(spark.createDataFrame([("review_1.csv", body)], SCHEMA)).collect()
    first, second = sorted(rows, key=lambda r: r.row_number)
    assert first["name"] == long.replace('""', '"')
    assert json.loads(first["raw"])["comment"] == "a b\x85c"
    assert second["id"] == "2" and second["name"] == ""


def test_tasks_share_one_feed(spark):
    """Made-up feeds with quoted line breaks, stray quotes, blank lines and all line ends, cut anywhere."""
    lines = ['id,name', '1,"a\n""b"",\r\nc"', "", '2,stray " quote', "\ufeff3,x", '"', ",,", '4,"open', '5,"y"z', '6,"end"']
    bodies = [None, "", "\ufeff", "\n", "id", "id\r", *(end.join(lines) + last for end in ("\n", "\r\n", "\r") for last in ("", end))]
    files = spark.createDataFrame([(f"review_{k}.csv", body) for k, body in enumerate(bodies)], SCHEMA)
    whole = sorted(map(str, records_and_headers(files).collect()))
    assert len(whole) > 6 * 8
    for stretch in (1, 2, 3, 7):
        assert sorted(map(str, records_and_headers(files, stretch).collect())) == whole
    many = "id,name\n" + "".join(f"{k},x\n" for k in range(60_000))
    read = read_csv_feed(spark.createDataFrame([("review_1.csv", many)], SCHEMA))
    assert all(r.row_number == int(r.id) + 2 for r in read.select("row_number", "id").collect())
    tasks = read.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 60_000


def test_repeated_member_names_are_valid(spark):
    body = '{"total": 1, "total": 2, "items": [{"id": "c_1", "name": "a", "name": "b"}]}'
    files = spark.createDataFrame([("page_1.json", body)], SCHEMA)
    assert [r["name"] for r in read_json_pages(files).collect()] == ["b"]
    assert page_file_validation(files).first()["parses"]


def test_second_of_two_loads_from_one_version_is_refused(spark, tmp_path):
    store = DirectoryStore(spark, str(tmp_path / "store"))
    one, other = store.begin(), store.begin()
    assert one.commit() == 1
    with pytest.raises(StaleAttemptError):
        other.commit()
    assert store.begin().commit() == 2


def test_versions_list_what_each_load_published(spark, sf0001, tmp_path):
    times = [datetime(2027, 1, 1, h) for h in range(4)]
    ledger = jobs.full_directory_load(spark, sf0001, *times, store_root=str(tmp_path / "s")).collect()
    assert [t for r in ledger for t in (r.started_at, r.finished_at)] == times
    versions = DirectoryStore(spark, str(tmp_path / "s")).versions().orderBy("version").collect()
    assert [v.source for v in versions] == ["json_pages", "review_csv"]
    for row, version in zip(ledger, versions, strict=True):
        assert version.ledger_id == row.id and version.rows_inserted == row.rows_inserted
    assert versions[1].companies > 0


def test_request_stats_add_up(spark, sf0001):
    stats = jobs.search_request_stats(spark, sf0001).collect()
    t = jobs._tables(spark, sf0001)
    totals = {r.request_id: r.total for r in search_match_totals(t.full(), t["search_requests"]).collect()}
    groups = {}
    for r in t["search_requests"].distinct().collect():
        term = " ".join((r.search or "").lower().split()) if not (r.search or "").strip() else r.search.strip().lower()
        groups.setdefault((term or None, r.city or None, r.category or None), set()).add(r.request_id)
    assert len(groups) == len(stats)
    for r in stats:
        own = groups[r.search, r.city, r.category]
        assert r.requests == len(own) and {totals[i] for i in own} == {r.results}
        assert r.finds_nothing == (r.results == 0)
