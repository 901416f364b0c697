"""Upkeep of the directory: merged twins, overwritten values, cleaning again, and retried records."""

from __future__ import annotations

import json
from datetime import datetime

from registrar import jobs
from registrar.plans import loads
from registrar.sources.store import DirectoryStore

T0, NOW = datetime(2025, 1, 1), datetime(2026, 6, 1)
# Companies, contacts and dimensions in this module are made up for the tests.
CITIES = [(1, "Москва"), (2, "мск"), (3, "ул. Мира, д. 5")]
CATEGORIES = [(1, "Кафе"), (2, " Кафе "), (3, "Кафе")]


def stage(df, name):
    return df.checkpoint()


def company(number, **values):
    row = {
        "id": f"c_{number:010d}", "name": f"Фирма {number}", "category_id": 1, "city_id": 1, "address": f"ул. Мира, д. {number}",
        "rating": None, "reviews_count": 0, "site": None, "phone": None, "phone_norm": None,
        "dedup_key": f"фирма{number}|москва|улмирад{number}", "source": "json_pages", "source_file": "page_1.json",
        "created_at": T0, "updated_at": T0,
    }
    return row | values


def by_number(rows):
    return {int(r.id[2:]): r for r in rows}


def test_merged_ids_account_for_every_company(spark, sf0001, tmp_path):
    before = sorted(r.id for r in jobs.upsert_companies(spark, sf0001).select("id").collect())
    root = str(tmp_path / "store")
    after = jobs.merge_twin_companies(spark, sf0001, store_root=root).collect()
    assert sorted([r.id for r in after] + [i for r in after for i in r.merged_ids]) == before
    tables = DirectoryStore(spark, root).read()
    assert tables["directory"].count() == len(after) < len(before)
    assert tables["merged_companies"].count() == len(before) - len(after)


def record(number, **values):
    fields = {"id": f"c_{number:010d}", "name": f"Новая {number}", "category": "Кафе", "city": "мск", "address": "д", "rating": "4,5"}
    return json.dumps(fields | values, ensure_ascii=False)
