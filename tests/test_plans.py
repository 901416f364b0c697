"""Plans stay on the JVM: no job evaluates Python per row or per batch."""

from __future__ import annotations

import pytest

from registrar import jobs

JOBS = [
    "top_categories", "city_ratings", "shared_sites", "clean_text", "clean_ratings",
    "audit_phones", "add_match_key", "read_csv_feed", "read_json_pages", "validate_json_records",
    "validate_feed_records", "match_existing_keys", "flag_contact_collisions", "load_warnings",
    "feed_format_conformance", "search_match_totals", "fix_affected_ids",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
