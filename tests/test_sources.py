"""Page and feed readers on files built by the tests, with their edge cases."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from registrar.sources import feeds, pages

# File names, bodies and companies in this module are made up for the tests.
T0 = datetime(2025, 1, 1)


def files(spark, items):
    return spark.createDataFrame([(n, b, T0) for n, b in items], "file_name string, body string, arrived_at timestamp")


def page(items, **extra):
    return json.dumps(dict(extra, items=items), ensure_ascii=False, indent=1)


def test_read_json_pages(spark):
    pf = files(spark, [
        ("page_002.json", page([{"id": "c_1", "rating": 5.0, "reviews_count": 4.55}], total=3)),
        ("page_001.json", page([{"id": 12, "rating": "4,5", "reviews_count": "5", "x": True}, {"id": "c_1"}], page=1)),
        ("page_003.json", json.dumps({"total": 1})),
        ("page_004.json", json.dumps({"items": None})),
        ("page_004.json.tmp", "{\"items\": ["),
        ("page_05_manifest.json", "{}"),
    ])
    rows = {(r.source_file, r.row_number): r for r in pages.read_json_pages(pf).collect()}
    assert set(rows) == {("page_001.json", 1), ("page_001.json", 2), ("page_002.json", 1)}
    a = rows[("page_002.json", 1)]
    assert (a.rating, a.reviews_count, a.reviews_is_number) == ("5", "4.55", True)
    b = rows[("page_001.json", 1)]
    assert (b.id, b.rating, b.reviews_count, b.reviews_is_number) == ("12", "4,5", "5", False)
    assert json.loads(b.raw)["x"] is True
    assert rows[("page_001.json", 2)].name is None


def test_malformed_page_fails_the_read(spark):
    pf = files(spark, [("page_1.json", page([{"id": "c_1"}])), ("page_2.json", "{\"items\": [")])
    with pytest.raises(Exception):
        pages.read_json_pages(pf).collect()


def test_no_page_file_fails(spark):
    with pytest.raises(pages.NoPageFilesError):
        pages.read_json_pages(files(spark, [("notes.txt", "x")]))


def test_page_file_validation_and_total(spark):
    pf = files(spark, [
        ("page_1.json", page([{"id": "a"}, {"id": "b"}], total=5, page=1, per_page=50)),
        ("page_2.json", page([{"id": "c"}], total="7")),
        ("page_3.json", "{"),
        ("page_x.json", page([])),
    ])
    v = {r.file_name: r for r in pages.page_file_validation(pf).collect()}
    assert (v["page_1.json"].item_count, v["page_1.json"].declared_total, v["page_1.json"].page) == (2, 5, 1)
    assert v["page_2.json"].declared_total is None
    assert v["page_3.json"].blocks_load and not v["page_3.json"].parses
    assert not v["page_x.json"].name_ok and v["page_x.json"].has_items
    ok = files(spark, [
        ("page_2.json", page([{"id": "c"}], total="7")),
        ("page_1.json", page([{"id": "a"}, {"id": "a"}], total=5)),
        ("page_3.json", page([{"id": "d"}], total=3)),
    ])
    r = pages.reconcile_declared_total(ok).collect()[0]
    assert (r.items_read, r.declared_total, r.declared_in, r.matches) == (4, 5, "page_1.json", False)


HEADER = "id,name,category,city,address,rating,reviews_count,site,phone"


def test_read_csv_feed_edges(spark):
    body = (
        "﻿" + HEADER + "\r\n"
        "c_1,\"Name, with comma\",Кафе,Москва,\"ул. Мира, д. 1\",4.5,3,,+7\r\n"
        "\r\n"
        "c_2,\"Multi\nline \"\"quoted\"\"\",a,b,c,d,e,f,g\r\n"
        "c_3,short\r\n"
        "c_4,n,c,t,a,1,2,s,p,EXTRA\r\n"
        ",,,,,,,,"
    )
    rows = feeds.read_csv_feed(files(spark, [("review_1.csv", body)])).orderBy("row_number").collect()
    assert [r.row_number for r in rows] == [2, 3, 4, 5, 6, 7]
    assert rows[0].name == "Name, with comma" and rows[0].site == "" and rows[0].phone == "+7"
    assert (rows[1].id, rows[1].name) == ("", None)
    assert rows[2].name == 'Multi\nline "quoted"'
    assert (rows[3].name, rows[3].category) == ("short", None)
    assert rows[4].phone == "p"
    assert json.loads(rows[4].raw) == dict(zip(HEADER.split(","), ["c_4", "n", "c", "t", "a", "1", "2", "s", "p"]))
    assert rows[5].id == "" and rows[5].phone == ""


def test_feed_binds_by_header_and_reports_columns(spark):
    body = "name,id,comment,city\nАльфа,c_9,hello,Тула\n"
    ff = files(spark, [("review_2.csv", body), ("review_3.csv", HEADER + "\n"), ("review_4.csv", "")])
    rows = feeds.read_csv_feed(ff).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.id, r.name, r.city, r.phone) == ("c_9", "Альфа", "Тула", None)
    checks = {c.file_name: c for c in feeds.check_feed_columns(ff).collect()}
    c = checks["review_2.csv"]
    assert not c.ok and c.extra == ["comment"] and "phone" in c.missing and not c.reordered
    assert checks["review_3.csv"].ok
    assert checks["review_4.csv"].header == []


def test_reordered_header(spark):
    cols = HEADER.split(",")
    body = ",".join(reversed(cols)) + "\n" + ",".join(str(i) for i in range(9)) + "\n"
    c = feeds.check_feed_columns(files(spark, [("review_5.csv", body)])).collect()[0]
    assert c.reordered and not c.ok and c.missing == [] and c.extra == []
