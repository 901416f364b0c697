"""Loads: conservation, reruns, atomic publishing, and per-file loads in arrival order."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from registrar import jobs
from registrar.plans import arrivals, loads
from registrar.sources.store import DirectoryStore
from tests.helpers import ALIASES

TS = datetime(2026, 1, 1, 12, 0, 0)
LATER = datetime(2026, 2, 1, 12, 0, 0)


def store(spark):
    return DirectoryStore(spark, tempfile.mkdtemp(prefix="run-store-"))


def state_of(spark, folder):
    return jobs.Tables(spark, folder).state()


def no_times(df):
    return df.drop("created_at", "updated_at")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_page_load_conserves_and_reruns(spark, sf0001):
    t = jobs.Tables(spark, sf0001)
    s = store(spark)
    _, first = loads.run_load(s, t.state(), loads.plan_page_load, t["page_files"], t["city_aliases"], TS, TS)
    row = loads.last_ledger_row(first).collect()[0]
    assert row.rows_read == row.rows_inserted + row.rows_updated + row.rows_rejected
    assert row.rows_read == jobs.read_json_pages(spark, sf0001).count()
    directory = first["directory"]
    assert directory.count() == directory.select("id").distinct().count()
    _, second = loads.run_load(
        s, loads.initial_state(first), loads.plan_page_load, t["page_files"], t["city_aliases"], LATER, LATER
    )
    for name in ("directory", "city_names", "category_names", "reject_log", "fix_log"):
        assert same_rows(no_times(first[name]), no_times(second[name])), name
    assert second["load_ledger"].count() == first["load_ledger"].count() + 1


def test_stopped_attempt_is_invisible(spark, sf0001):
    t = jobs.Tables(spark, sf0001)
    s = store(spark)
    attempt = s.begin()
    outcome = loads.plan_page_load(t.state(), t["page_files"], t["city_aliases"], TS, TS, attempt.stage)
    attempt.write({"directory": outcome.tables["directory"]})
    assert s.read() is None
    restarted = jobs.restart_interrupted_load(spark, sf0001, run_ts=TS, end_ts=TS, store_root=s.root)
    single = jobs.upsert_companies(spark, sf0001, run_ts=TS).drop("action")
    assert same_rows(restarted, single)
    assert s.read()["load_ledger"].count() == t["load_ledger"].count() + 1


def test_feed_load_conserves(spark, sf0001):
    row = jobs.load_review_feed(spark, sf0001, run_ts=TS, end_ts=TS).collect()[0]
    assert row.rows_read == row.rows_inserted + row.rows_rejected
    assert row.rows_updated == 0


# Page files, companies and a directory made up for the test.
def page(items, total=None):
    body = {"items": items}
    if total is not None:
        body["total"] = total
    return json.dumps(body, ensure_ascii=False)


def company(i, name, city="Москва", address="ул. Мира, д. 1", rating="4.5", reviews=3):
    return {"id": f"c_{i:010d}", "name": name, "category": "Кафе", "city": city,
            "address": address, "rating": rating, "reviews_count": reviews, "site": None,
            "phone": "+7 (900) 000-00-00"}


def small_state(spark):
    schema = (
        "id string, name string, category_id bigint, city_id bigint, address string, rating decimal(2,1), "
        "reviews_count int, site string, phone string, phone_norm string, dedup_key string, source string, "
        "source_file string, created_at timestamp, updated_at timestamp"
    )
    t0 = datetime(2025, 1, 1)
    directory = spark.createDataFrame(
        [("c_0000000001", "Старое", 1, 1, "a", None, 0, None, None, None, None, "review_csv", "f", t0, t0)],
        schema,
    )
    cities = spark.createDataFrame([(1, "Москва")], "id bigint, name string")
    categories = spark.createDataFrame([(1, "Кафе")], "id bigint, name string")
    rejects = spark.createDataFrame(
        [("page_2.json", 1, None, "BAD_ID", "old", "{}", t0), ("other.json", 1, None, "BAD_ID", "old", "{}", t0)],
        "source_file string, row_number bigint, external_id string, reason_code string, reason string, raw string, created_at timestamp",
    )
    fixes = spark.createDataFrame(
        [], "source_file string, row_number bigint, fix_index int, external_id string, field string, "
        "fix_code string, old_value string, new_value string, created_at timestamp",
    )
    ledger = spark.createDataFrame(
        [(7, "json_pages", t0, t0, 0, 0, 0, 0, "x")],
        "id bigint, source string, started_at timestamp, finished_at timestamp, rows_read bigint, "
        "rows_inserted bigint, rows_updated bigint, rows_rejected bigint, notes string",
    )
    return {"directory": directory, "city_names": cities, "category_names": categories,
            "reject_log": rejects, "fix_log": fixes, "load_ledger": ledger}


def test_arrival_order_equals_one_load_per_file(spark):
    files = [
        # arrives last although its name sorts first: it overwrites c_2
        ("page_1.json", page([company(2, "Бета Поздняя"), company(5, "Эпсилон", city="Питер")]), datetime(2026, 3, 3)),
        ("page_2.json", page([company(1, "Альфа"), company(2, "Бета"), company(2, "Бета"),
                              company(3, "ООО Альфа")], total=4), datetime(2026, 3, 1)),
        ("page_3.json", page([company(4, "Альфа"), company(6, "Новая", city="Тверь")]), datetime(2026, 3, 2)),
        ("page_3.json.tmp", "{", datetime(2026, 3, 2)),
    ]
    page_files = spark.createDataFrame(files, "file_name string, body string, arrived_at timestamp")
    aliases = spark.createDataFrame(ALIASES, "alias_key string, city string")

    bulk = arrivals.plan_page_arrivals(small_state(spark), page_files, aliases, store(spark).begin().stage)

    seq_store = store(spark)
    state = small_state(spark)
    for name, _, arrived in sorted(files, key=lambda f: (f[2], f[0])):
        if name.endswith(".tmp"):
            continue
        one = page_files.filter(F.col("file_name") == name)
        _, published = loads.run_load(
            seq_store, state, loads.plan_page_load, one, aliases, arrived, arrived
        )
        state = loads.initial_state(published)

    for table in ("directory", "city_names", "category_names", "reject_log", "fix_log"):
        assert same_rows(bulk.tables[table], state[table]), table
    cols = ["id", "source", "started_at", "rows_read", "rows_inserted", "rows_updated", "rows_rejected"]
    assert same_rows(bulk.tables["load_ledger"].select(cols), state["load_ledger"].select(cols))
    d = {r.id: r for r in bulk.tables["directory"].collect()}
    assert d["c_0000000002"].name == "Бета Поздняя"
    assert d["c_0000000001"].source == "review_csv"


def test_guard_blocks_added_violations(spark):
    state = small_state(spark)
    good = state["directory"]
    loads.guard_constraints(state, state, good.limit(0))
    bad = good.withColumn("rating", F.lit(7).cast("decimal(2,1)")).withColumn("city_id", F.lit(99).cast("long"))
    with pytest.raises(loads.ConstraintViolation):
        loads.guard_constraints(state, state, bad)
