"""Queries over stored tables agree with independent DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from registrar import jobs
from registrar.operators import analytics, audit, dimensions, search, validation
from tests.oracle import assert_same

CASES = [
    (jobs.top_categories, analytics.TOP_CATEGORIES_SQL),
    (jobs.city_ratings, analytics.CITY_RATINGS_SQL),
    (jobs.site_share, analytics.SITE_SHARE_SQL),
    (jobs.shared_sites, analytics.SHARED_SITES_SQL),
    (jobs.shared_phones, analytics.SHARED_PHONES_SQL),
    (jobs.directory_totals, analytics.DIRECTORY_TOTALS_SQL),
    (jobs.source_distribution, analytics.SOURCE_DISTRIBUTION_SQL),
    (jobs.rating_without_reviews, analytics.RATING_WITHOUT_REVIEWS_SQL),
    (jobs.rejects_by_file, audit.REJECTS_BY_FILE_SQL),
    (jobs.reject_reason_summary, audit.REJECT_REASON_SUMMARY_SQL),
    (jobs.fix_summary, audit.FIX_SUMMARY_SQL),
    (jobs.file_fix_counts, audit.FILE_FIX_COUNTS_SQL),
    (jobs.outreach_contacts, analytics.OUTREACH_CONTACTS_SQL),
    (jobs.fix_affected_ids, audit.FIX_AFFECTED_IDS_SQL),
    (jobs.reject_listing, audit.REJECT_LISTING_SQL),
    (jobs.fix_listing, audit.FIX_LISTING_SQL),
    (jobs.run_listing, audit.RUN_LISTING_SQL),
    (jobs.companies_full, dimensions.COMPANIES_FULL_SQL),
    (jobs.search_companies, search.SEARCH_COMPANIES_SQL),
    (jobs.city_facets, search.CITY_FACETS_SQL),
    (jobs.category_facets, search.CATEGORY_FACETS_SQL),
    (jobs.check_constraints, validation.CHECK_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_odd_tables(spark, data_root, folder):
    path = str(data_root / folder)
    for job, sql in CASES:
        assert_same(job(spark, path), path, sql)
