"""Delivered files: faults, the delivery that lands, and that the readers accept what landed."""

from __future__ import annotations

from datetime import datetime, timedelta

from registrar import jobs
from registrar.sources.deliveries import judge_deliveries
from registrar.sources.feeds import read_csv_feed
from registrar.sources.pages import page_file_validation, read_json_pages
from registrar.sources.store import DirectoryStore

T0 = datetime(2025, 3, 1)
HEADER = "id,name,phone\r\n"

# Made-up files: name, content, fault, number of records.
FILES = [
    ("page_1.json", b'{"total": 2, "items": [{"id": "c_1"}, 5]}', None, 2),
    ("page_1.json", b'{"items": [{"id": "c_1"}]}\n', None, 1),
    ("page_2.json", b'{"items": [1]} {"items": [2]}', "BAD_PAGE", 0),
    ("page_2.json", b'{"items": [1]}}', "BAD_PAGE", 0),
    ("page_2.json", b'{"items": [1]}]', "BAD_PAGE", 0),
    ("page_2.json", b'{"items": [1]},{"items": [1]}', "BAD_PAGE", 0),
    ("page_3.json", b'{"items": {"id": 1}}', "BAD_PAGE", 0),
    ("page_3.json", b'{"items": [1], "items": {}}', "BAD_PAGE", 0),
    ("page_3.json", b'{"items": "none"}', "BAD_PAGE", 0),
    ("page_4.json", "﻿{}".encode(), "BAD_PAGE", 0),
    ("page_4.json", b"[]", "BAD_PAGE", 0),
    ("page_4.json", b"null", "BAD_PAGE", 0),
    ("page_4.json", b"", "BAD_PAGE", 0),
    ("page_4.json", b"{'items': []}", "BAD_PAGE", 0),
    ("page_4.json", b'{"items": [NaN]}', "BAD_PAGE", 0),
    ("page_5.json", b'{"items": [1], "items": null}', None, 0),
    ("page_6.json", b"{}", None, 0),
    ("page_7.json", '{"items": [{"name": "Кафе"}]}'.encode("cp1251"), "NOT_UTF8", 0),
    ("PAGE_8.json", b"\xff", None, 0),
    ("review_1.csv.part", b'"', None, 0),
    ("review_1.csv", (HEADER + '1,"a ""b"", c\nd",\r\n2,,\r\n').encode(), None, 2),
    ("review_2.csv", (HEADER + '1,"never closed,5\r\n2,b,c\r\n').encode(), "BAD_QUOTES", 0),
    ("review_2.csv", (HEADER + '1,"closed" early,5\r\n2,"b",c\r\n').encode(), "BAD_QUOTES", 0),
    ("review_2.csv", (HEADER + '1,5" pipe,5\r\n2,"b",c\r\n').encode(), "BAD_QUOTES", 0),
    ("review_3.csv", ("﻿" + '"id",name\r1,""\r\r').encode(), None, 2),
    ("review_4.csv", HEADER.encode(), None, 0),
    ("review_5.csv", b"", None, 0),
    ("review_6.csv", b"id\n" + b"\xe0\n", "NOT_UTF8", 0),
    ("review_7.csv", ("id,comment\n1,\"" + 'x""y,\n' * 20_000 + '"\n').encode(), None, 1),
]


def deliveries(spark, files):
    rows = [(i, name, content, T0) for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "delivery_id long, file_name string, content binary, delivered_at timestamp")


def test_faults_and_record_counts(spark):
    found = judge_deliveries(deliveries(spark, [f[:2] for f in FILES])).collect()
    verdicts = {r.delivery_id: (r.fault, r.records) for r in found}
    assert verdicts == {i: (fault, records) for i, (_, _, fault, records) in enumerate(FILES)}


def write_table(spark, folder, rows):
    schema = "delivery_id long, file_name string, content binary, delivered_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/deliveries.parquet")


def test_latest_sound_delivery_lands(spark, tmp_path):
    hour = timedelta(hours=1)
    first, second, broken = b'{"items": [1]}', b'{"items": [1, 2]}', b'{"items": ['
    write_table(spark, tmp_path, [
        (1, "page_1.json", second, T0 + hour),
        (2, "page_1.json", first, T0),
        (3, "page_1.json", broken, T0 + 2 * hour),
        (4, "page_2.json", first, T0),
        (5, "page_2.json", second, T0),
        (6, "page_3.json", None, T0),
        (7, "notes.txt", b"\xff\x00", T0),
        (8, "review_1.csv", b"id\n1\n", T0),
    ])
    root = str(tmp_path / "store")
    status = {r.delivery_id: r.status for r in jobs.land_deliveries(spark, str(tmp_path), store_root=root).collect()}
    assert status == {
        1: "landed", 2: "superseded", 3: "broken", 4: "superseded", 5: "landed", 6: "broken", 7: "ignored", 8: "landed",
    }
    tables = DirectoryStore(spark, root).read()
    pages = {r.file_name: (r.body, r.arrived_at) for r in tables["page_files"].collect()}
    assert pages == {"page_1.json": (second.decode(), T0 + hour), "page_2.json": (second.decode(), T0)}
    kept = {r.delivery_id: (r.content and bytes(r.content), r.fault) for r in tables["broken_files"].collect()}
    assert kept == {3: (broken, "BAD_PAGE"), 6: (None, "BAD_PAGE")}


def test_readers_accept_all_that_landed(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    found = jobs.land_deliveries(spark, sf001, store_root=root).collect()
    source = spark.read.parquet(f"{sf001}/deliveries.parquet")
    assert len(found) == source.count()
    assert {r.status for r in found} == {"landed", "superseded", "broken", "ignored"}
    tables = DirectoryStore(spark, root).read()
    for kind, rows in (("page", read_json_pages(tables["page_files"])), ("feed", read_csv_feed(tables["feed_files"]))):
        expected = {r.file_name: r.records for r in found if r.status == "landed" and r.kind == kind and r.records}
        assert {r.source_file: r["count"] for r in rows.groupBy("source_file").count().collect()} == expected


def test_large_pages_are_read_item_by_item_with_the_same_result(spark, monkeypatch):
    bodies = [content.decode("utf8") for name, content, fault, _ in FILES if "a" < name < "page_7"]
    bodies.remove('{"items": [1], "items": {}}')  # the one difference, see with_page
    bodies += ['{"total": 3, "items": [{"id": 5.0, "name": "a", "reviews_count": 2}, null]}', '{"items": [{"id": "\\u00e9"}]}']
    rows = [(f"page_{i}.json", body) for i, body in enumerate(bodies)]
    files = spark.createDataFrame(rows, "file_name string, body string")

    def read():
        checks = {r.file_name: r for r in page_file_validation(files).collect()}
        sound = files.filter(files.file_name.isin([name for name, r in checks.items() if r.parses]))
        return checks, sorted(map(str, read_json_pages(sound).collect()))

    whole = read()
    monkeypatch.setattr("registrar.sources.pages.MAX_WHOLE_BODY", 0)
    by_item = read()
    assert {name: r for name, r in by_item[0].items() if r != whole[0][name]} == {}
    assert by_item[1] == whole[1]
