"""Streams over landing files: restarts neither skip nor repeat, a bad page stops the stream."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from registrar.sources.store import DirectoryStore
from registrar.streaming import ingest
from tests.helpers import ALIASES
from tests.test_loads import small_state


def landing(files) -> str:
    """A landing folder holding page_files.parquet with the given (name, body, time) rows."""
    folder = tempfile.mkdtemp(prefix="run-landing-")
    land(files, os.path.join(folder, "page_files.parquet"))
    return folder


def land(files, path) -> None:
    table = pa.table(
        {
            "file_name": [f[0] for f in files],
            "body": [f[1] for f in files],
            "arrived_at": pa.array([f[2] for f in files], pa.timestamp("us")),
        }
    )
    pq.write_table(table, path)


# Made-up page exports for the tests.
def page(*items):
    return json.dumps({"items": list(items)}, ensure_ascii=False)


def item(i, name, rating="4.5"):
    return {"id": f"c_{i:010d}", "name": name, "city": "Москва", "address": "ул. Мира, д. 1",
            "rating": rating, "reviews_count": 1}


FILES = [
    ("page_1.json", page(item(1, "Альфа"), item(2, "Бета", rating="9"), item(2, "Бета")), datetime(2026, 1, 1)),
    ("page_2.json", page(item(3, "Гамма"), item(4, "", rating="x")), datetime(2026, 1, 2)),
]


def test_reject_counts_restart_counts_each_file_once(spark):
    folder = landing(FILES)
    aliases = spark.createDataFrame(ALIASES, "alias_key string, city string")
    sink = tempfile.mkdtemp(prefix="run-sink-")
    ckpt = tempfile.mkdtemp(prefix="run-ckpt-")
    first = {tuple(r[:2]): r[2] for r in ingest.run_reject_count_stream(spark, folder, sink, aliases, ckpt).collect()}
    again = {tuple(r[:2]): r[2] for r in ingest.run_reject_count_stream(spark, folder, sink, aliases, ckpt).collect()}
    assert first == {("page_1.json", "BAD_RATING"): 1, ("page_2.json", "MISSING_NAME"): 1}
    assert again == first


def test_page_stream_restart_and_bad_file(spark):
    aliases = spark.createDataFrame(ALIASES, "alias_key string, city string")
    store = DirectoryStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    ckpt = tempfile.mkdtemp(prefix="run-ckpt-")
    state = small_state(spark)
    ingest.run_page_stream(spark, landing(FILES), store, state, aliases, ckpt)
    published = store.read()
    ids = {r.id for r in published["directory"].collect()}
    assert {"c_0000000001", "c_0000000002", "c_0000000003"} <= ids
    runs = published["load_ledger"].count()
    assert runs == state["load_ledger"].count() + 2
    folder = landing(FILES)
    store_r = DirectoryStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    ckpt_r = tempfile.mkdtemp(prefix="run-ckpt-")
    ingest.run_page_stream(spark, folder, store_r, state, aliases, ckpt_r)
    ingest.run_page_stream(spark, folder, store_r, state, aliases, ckpt_r)
    assert store_r.read()["load_ledger"].count() == runs

    bad = FILES + [
        ("page_3.json", "{\"items\": [", datetime(2026, 1, 3)),
        ("page_4.json", page(item(9, "Поздняя")), datetime(2026, 1, 4)),
    ]
    store2 = DirectoryStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    with pytest.raises(Exception):
        ingest.run_page_stream(spark, landing(bad), store2, state, aliases, tempfile.mkdtemp(prefix="run-ckpt-"))
    stopped = store2.read()
    ids = {r.id for r in stopped["directory"].collect()}
    assert "c_0000000003" in ids and "c_0000000009" not in ids

def ids(store):
    return {r.id for r in store.read()["directory"].collect()}


def test_restart_goes_on_from_the_bad_page_once_it_is_mended(spark):
    aliases = spark.createDataFrame(ALIASES, "alias_key string, city string")
    late = ("page_4.json", page(item(9, "Поздняя")), datetime(2026, 1, 4))
    folder = landing([*FILES, ("page_3.json", "{\"items\": [", datetime(2026, 1, 3, 0, 0, 0, 123456)), late])
    store = DirectoryStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    ckpt = tempfile.mkdtemp(prefix="run-ckpt-")
    for _ in range(2):
        with pytest.raises(Exception, match="page_3.json"):
            ingest.run_page_stream(spark, folder, store, small_state(spark), aliases, ckpt)
        assert store.latest_version() == 1 and "c_0000000009" not in ids(store)

    mended = ("page_3.json", page(item(8, "Восьмая")), datetime(2026, 1, 3, 0, 0, 0, 123456))
    land([*FILES, mended, late], os.path.join(folder, "page_files.parquet"))
    ingest.run_page_stream(spark, folder, store, small_state(spark), aliases, ckpt)
    assert {"c_0000000003", "c_0000000008", "c_0000000009"} <= ids(store)
    # One run for each file: none was loaded twice.
    assert store.read()["load_ledger"].count() == small_state(spark)["load_ledger"].count() + 4


def test_feeds_add_up_and_share_a_store_with_pages(spark):
    aliases = spark.createDataFrame(ALIASES, "alias_key string, city string")
    store = DirectoryStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    state = small_state(spark)
    ingest.run_page_stream(spark, landing(FILES), store, state, aliases, tempfile.mkdtemp(prefix="run-ckpt-"))

    # Made-up feeds; the second repeats a company of the first.
    header = "id,name,category,city,address,rating,reviews_count,site,phone\n"
    row = "c_{:010d},{},Кафе,Москва,ул. Мира,4.5,3,,\n".format
    folder, ckpt = tempfile.mkdtemp(prefix="run-landing-"), tempfile.mkdtemp(prefix="run-ckpt-")
    table = os.path.join(folder, "feed_files.parquet")
    os.mkdir(table)
    landings = [
        ("a.csv", header + row(21, "Липа") + row(22, "Клён"), {21, 22}),
        ("b.csv", header + row(21, "Ольха") + row(23, "Ясень"), {21, 22, 23}),
        ("a.csv", header + row(24, "Рябина"), {23, 24}),
    ]
    for day, (name, body, expected) in enumerate(landings, 1):
        land([(name, body, datetime(2026, 2, day))], os.path.join(table, f"part-{day}.parquet"))
        ingest.run_feed_stream(spark, folder, store, state, aliases, ckpt)
        found = {int(i[2:]) for i in ids(store)}
        assert {i for i in found if i > 20} == expected
        assert {1, 2, 3} <= found
    rejected = store.read()["reject_log"].filter("source_file = 'b.csv'").collect()
    assert [(r.external_id, r.reason_code) for r in rejected] == [("c_0000000021", "ALREADY_IN_DB")]


def test_later_arrival_wins_whatever_part_file_holds_it(spark, tmp_path):
    early, late = datetime(2025, 3, 1), datetime(2025, 3, 9)
    rows = [("page_1.json", page(item(5, "Поздняя")), late), ("page_2.json", page(item(5, "Ранняя")), early)]
    for row in rows:
        files = spark.createDataFrame([row], "file_name string, body string, arrived_at timestamp")
        files.coalesce(1).write.mode("append").parquet(str(tmp_path / "page_files.parquet"))
    store = DirectoryStore(spark, str(tmp_path / "store"))
    aliases = spark.createDataFrame(ALIASES, "alias_key string, city string")
    ingest.run_page_stream(spark, str(tmp_path), store, small_state(spark), aliases)
    found = store.read()["directory"].filter("id = 'c_0000000005'").first()
    assert (found.name, found.updated_at, found.created_at) == ("Поздняя", late, early)
    assert store.latest_version() == 1
