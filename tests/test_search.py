"""Search: single requests with paging edges, and every logged request against brute force."""

from __future__ import annotations

import math
import re

import pytest

from registrar import jobs
from registrar.operators import search

# Search terms below are made up for the tests; the logged requests come from the stored tables.
WS = re.compile(
    "^[\\t\\n\\x0b\\f\\r \\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]+|"
    "[\\t\\n\\x0b\\f\\r \\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]+$"
)
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def js_number(text):
    t = WS.sub("", text)
    if t == "":
        return 0.0
    if t in ("Infinity", "+Infinity"):
        return math.inf
    if t == "-Infinity":
        return -math.inf
    if NUM.match(t):
        return float(t)
    return math.nan


def clamp(x, low, high):
    if not math.isfinite(x):
        return 1
    return int(max(low, min(high, x)))


def brute_force(companies, req):
    term = WS.sub("", req["search"] or "").lower()
    rows = [
        c for c in companies
        if (not term or term in (c["name"] or "").lower())
        and (not req["city"] or c["city"] == req["city"])
        and (not req["category"] or c["category"] == req["category"])
    ]
    pp = clamp(js_number(req["per_page"]) if req["per_page"] is not None else 25.0, 1, 100)
    total_pages = max(1, -(-len(rows) // pp))
    page = clamp(js_number(req["page"]) if req["page"] is not None else 1.0, 1, total_pages)
    rows.sort(key=lambda c: (-c["reviews_count"], c["name"].encode(), c["id"].encode()))
    start = (page - 1) * pp
    return len(rows), page, pp, total_pages, [c["id"] for c in rows[start:start + pp]]


def test_every_logged_request_matches_brute_force(spark, sf001):
    t = jobs.Tables(spark, sf001)
    companies = [r.asDict() for r in t.full().collect()]
    requests = {r.request_id: r.asDict() for r in t["search_requests"].collect()}
    totals = {r.request_id: r for r in jobs.search_match_totals(spark, sf001).collect()}
    pages = {}
    for r in jobs.search_request_batch(spark, sf001).collect():
        pages.setdefault(r.request_id, []).append((r.position, r.id))
    assert set(totals) == set(requests)
    for rid, req in requests.items():
        total, page, pp, total_pages, ids = brute_force(companies, req)
        got = totals[rid]
        assert (got.total, got.page, got.per_page, got.total_pages) == (total, page, pp, total_pages), req
        assert [i for _, i in sorted(pages.get(rid, []))] == ids, req


def test_single_search_paging(spark, sf001):
    full = jobs.Tables(spark, sf001).full()
    everything = search.search_companies(full, page=99999, per_page=9999).collect()
    total = everything[0].total
    assert everything[0].per_page == 100 and everything[0].page == everything[0].total_pages
    assert len(everything) == total - (everything[0].total_pages - 1) * 100
    none = search.search_companies(full, search="zzzz-no-such-name").collect()
    assert none == []
    first = search.search_companies(full, search="%", page=0, per_page=-5).collect()
    assert all("%" in r.name for r in first)
    assert len(first) <= 1


def joins(spark, job, folder, threshold):
    """The joins of a job's last plan, if frames up to ``threshold`` may be sent to every task unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        plan = job(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return re.findall(r"BroadcastHashJoin|SortMergeJoin|BroadcastNestedLoopJoin", plan)


@pytest.mark.parametrize("job", [jobs.search_match_totals, jobs.search_request_stats])
def test_joins_of_matches_do_not_trust_estimated_sizes(spark, sf0001, job):
    """Estimates don't see how many substrings or matches a name has, so a large frame could go to the driver."""
    assert joins(spark, job, sf0001, "10MB") == joins(spark, job, sf0001, "-1")


def test_terms_of_every_length(spark):
    names = ["Ab", "abcdefg", "ABCDEFGH xy", "a\nb", "𝒳𝒴𝒵 abc", "", None]
    full = spark.createDataFrame(
        [(str(i), n, "K" if i % 2 else None, "C") for i, n in enumerate(names)], "id string, name string, category string, city string"
    )
    terms = ["a", "ab", "abc", "abcd", "bcdefg", "abcdefgh", "H XY", "\n", "𝒴", "𝒳𝒴𝒵", "zz", " ", None]
    asked = [(t, city, cat) for t in terms for city in (None, "", "C", "c") for cat in (None, "K")]
    requests = spark.createDataFrame(
        [(i, *a, None, None) for i, a in enumerate(asked)],
        "request_id long, search string, city string, category string, page string, per_page string",
    )
    rows = [r.asDict() for r in full.collect()]
    got = {r.request_id: r.total for r in search.search_match_totals(full, requests).collect()}
    for i, (term, city, category) in enumerate(asked):
        term = WS.sub("", term or "").lower()
        want = [
            r for r in rows
            if (not term or term in (r["name"] or "").lower())
            and (not city or r["city"] == city)
            and (not category or r["category"] == category)
        ]
        assert got[i] == len(want), asked[i]
