"""Ready-to-run jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding the directory's tables
(``<folder>/<table>.parquet``), reads what it needs and returns a DataFrame.
Parameters keep their documented defaults; load jobs publish into a versioned
store under the session's checkpoint folder unless given another root.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import (
    analytics,
    audit,
    cleaning,
    dimensions,
    journals,
    matching,
    merge,
    profiling,
    search,
    upkeep,
    validation,
)
from registrar.operators.joins import attach_row
from registrar.plans import loads, retries
from registrar.sources import deliveries, feeds, pages
from registrar.sources.store import STATE_TABLES, DirectoryStore
from registrar.sources.tables import read_table


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def classified_pages(self) -> DataFrame:
        """All page records with their verdicts, cleaned and judged once."""
        if "classified pages" not in self._cache:
            cleaned = validation.stage(cleaning.for_load(_cleaned_pages(self, stage=False)))
            self._cache["classified pages"] = validation.stage(validation.classify_json(cleaned))
        return self._cache["classified pages"]

    def classified_feed(self) -> DataFrame:
        """All feed records with their verdicts, cleaned and judged once."""
        if "classified feed" not in self._cache:
            cleaned = validation.stage(cleaning.for_load(_cleaned_feed(self, stage=False)))
            judged = validation.classify_feed(cleaned, self["directory"])
            self._cache["classified feed"] = validation.stage(judged)
        return self._cache["classified feed"]

    def state(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in STATE_TABLES}

    def full(self) -> DataFrame:
        return dimensions.companies_full(self["directory"], self["city_names"], self["category_names"])

    def default_run_ts(self) -> datetime:
        """The latest arrival among the landing files: when a load over them can start."""
        a = self["page_files"].select("arrived_at").unionByName(self["feed_files"].select("arrived_at"))
        value = a.agg(F.max("arrived_at")).first()[0]
        return value or datetime(1970, 1, 1)


def _tables(spark, folder) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- analytics


def top_categories(spark, folder, n: int = 5):
    return analytics.top_categories(_tables(spark, folder).full(), n)


def city_ratings(spark, folder, min_reviews: int = 10, min_companies: int = 3):
    return analytics.city_ratings(_tables(spark, folder).full(), min_reviews, min_companies)


def city_ratings_approx(spark, folder, min_reviews: int = 10, min_companies: int = 3):
    return analytics.city_ratings(_tables(spark, folder).full(), min_reviews, min_companies, approx=True)


def site_share(spark, folder):
    return analytics.site_share(_tables(spark, folder).full())


def shared_sites(spark, folder):
    return analytics.shared_sites(_tables(spark, folder)["directory"])


def shared_phones(spark, folder):
    return analytics.shared_phones(_tables(spark, folder)["directory"])


def directory_totals(spark, folder):
    t = _tables(spark, folder)
    return analytics.directory_totals(t["directory"], t["city_names"], t["category_names"])


def source_distribution(spark, folder):
    return analytics.source_distribution(_tables(spark, folder)["directory"])


def source_distribution_approx(spark, folder):
    return analytics.source_distribution(_tables(spark, folder)["directory"], approx=True)


def rating_without_reviews(spark, folder):
    return analytics.rating_without_reviews(_tables(spark, folder)["directory"])


def companies_full(spark, folder):
    return _tables(spark, folder).full()


def city_facets(spark, folder):
    t = _tables(spark, folder)
    return search.city_facets(t["directory"], t["city_names"])


def category_facets(spark, folder):
    t = _tables(spark, folder)
    return search.category_facets(t["directory"], t["category_names"])


def check_constraints(spark, folder):
    t = _tables(spark, folder)
    return validation.check_constraints(t["directory"], t["city_names"], t["category_names"])


def shared_contact_clusters(spark, folder):
    return matching.shared_contact_clusters(_tables(spark, folder)["directory"])


def search_companies(spark, folder, search_term=None, city=None, category=None, page=None, per_page=None):
    return search.search_companies(
        _tables(spark, folder).full(), search_term, city, category, page, per_page
    )


# ---------------------------------------------------------------- audit


def rejects_by_file(spark, folder):
    return audit.rejects_by_file(_tables(spark, folder)["reject_log"])


def reject_reason_summary(spark, folder, file_filter: str = "page_%"):
    return audit.reject_reason_summary(_tables(spark, folder)["reject_log"], file_filter)


def fix_summary(spark, folder, file: str | None = None):
    return audit.fix_summary(_tables(spark, folder)["fix_log"], file)


def file_fix_counts(spark, folder):
    return audit.file_fix_counts(_tables(spark, folder)["fix_log"])


def fix_affected_ids(spark, folder, file: str | None = None):
    return audit.fix_affected_ids(_tables(spark, folder)["fix_log"], file)


def reject_listing(spark, folder, file: str | None = None):
    log = _tables(spark, folder)["reject_log"]
    return audit.reject_listing(log, file if file is not None else audit.first_file(log))


def fix_listing(spark, folder, file: str | None = None):
    log = _tables(spark, folder)["fix_log"]
    return audit.fix_listing(log, file if file is not None else audit.first_file(log))


def run_listing(spark, folder):
    return audit.run_listing(_tables(spark, folder)["load_ledger"])


# ---------------------------------------------------------------- sources


def read_json_pages(spark, folder):
    return pages.read_json_pages(_tables(spark, folder)["page_files"])


def page_file_validation(spark, folder):
    return pages.page_file_validation(_tables(spark, folder)["page_files"])


def reconcile_declared_total(spark, folder):
    return pages.reconcile_declared_total(_tables(spark, folder)["page_files"])


def read_csv_feed(spark, folder):
    return feeds.read_csv_feed(_tables(spark, folder)["feed_files"])


def check_feed_columns(spark, folder):
    return feeds.check_feed_columns(_tables(spark, folder)["feed_files"])


def land_deliveries(spark, folder, store_root=None):
    """Sort delivered files into landing tables and broken ones; return a verdict for each.

    Publishes the landed ``page_files`` and ``feed_files``, which the loads can
    read, together with the ``broken_files`` and the verdicts.
    """
    found = _tables(spark, folder)["deliveries"]
    store = DirectoryStore(spark, store_root)
    return _publish(store, lambda stage: deliveries.sort_deliveries(found, stage))["deliveries"]


# ---------------------------------------------------------------- cleaning


def _all_cleaned(t: Tables) -> DataFrame:
    raw = cleaning.all_raw_records(t["page_files"], t["feed_files"])
    return cleaning.clean_records(raw, t["city_aliases"])


def _cleaned_pages(t: Tables, stage: bool = True) -> DataFrame:
    cleaned = cleaning.clean_records(pages.read_json_pages(t["page_files"]), t["city_aliases"])
    return validation.stage(cleaned) if stage else cleaned


def _cleaned_feed(t: Tables, stage: bool = True) -> DataFrame:
    cleaned = cleaning.clean_records(feeds.feed_records(t["feed_files"]), t["city_aliases"])
    return validation.stage(cleaned) if stage else cleaned


def repair_mojibake(spark, folder):
    return cleaning.repair_mojibake(_all_cleaned(_tables(spark, folder)))


def clean_text(spark, folder):
    return cleaning.clean_text(_all_cleaned(_tables(spark, folder)))


def canonicalize_cities(spark, folder):
    return cleaning.canonicalize_cities(_all_cleaned(_tables(spark, folder)))


def null_placeholders(spark, folder):
    return cleaning.null_placeholders(_all_cleaned(_tables(spark, folder)))


def clean_ratings(spark, folder):
    return cleaning.clean_ratings(_all_cleaned(_tables(spark, folder)))


def clean_review_counts(spark, folder):
    return cleaning.clean_review_counts(_all_cleaned(_tables(spark, folder)))


def clean_sites(spark, folder):
    return cleaning.clean_sites(_all_cleaned(_tables(spark, folder)))


def audit_phones(spark, folder):
    return cleaning.audit_phones(_all_cleaned(_tables(spark, folder)))


def add_match_key(spark, folder):
    return cleaning.add_match_key(_all_cleaned(_tables(spark, folder)))


# ---------------------------------------------------------------- profiling


def feed_value_frequencies(spark, folder):
    return profiling.feed_value_frequencies(read_csv_feed(spark, folder))


def feed_distinct_values_approx(spark, folder):
    return profiling.feed_distinct_values_approx(read_csv_feed(spark, folder))


def feed_format_conformance(spark, folder):
    t = _tables(spark, folder)
    return profiling.feed_format_conformance(_cleaned_feed(t, stage=False), t["feed_files"])


def feed_id_ranges(spark, folder):
    t = _tables(spark, folder)
    return profiling.feed_id_ranges(_cleaned_feed(t, stage=False), t["feed_files"], t["directory"])


def feed_base_overlap(spark, folder):
    t = _tables(spark, folder)
    return profiling.feed_base_overlap(_cleaned_feed(t, stage=False), t["directory"], t.full())


# ---------------------------------------------------------------- validation and matching


def validate_json_records(spark, folder):
    return validation.validation_view(_tables(spark, folder).classified_pages())


def validate_feed_records(spark, folder):
    return validation.validation_view(_tables(spark, folder).classified_feed())


def detect_column_shift(spark, folder):
    return validation.detect_column_shift(_cleaned_feed(_tables(spark, folder), stage=False))


def json_duplicate_ids(spark, folder):
    return matching.json_duplicate_ids(_cleaned_pages(_tables(spark, folder)))


def feed_duplicate_ids(spark, folder):
    return matching.feed_duplicate_ids(_cleaned_feed(_tables(spark, folder)))


def dedup_by_match_key(spark, folder):
    return matching.dedup_by_match_key(_cleaned_pages(_tables(spark, folder)))


def match_existing_ids(spark, folder):
    t = _tables(spark, folder)
    return matching.match_existing_ids(_cleaned_feed(t, stage=False), t["directory"])


def match_existing_keys(spark, folder):
    t = _tables(spark, folder)
    return matching.match_existing_keys(_cleaned_feed(t, stage=False), t["directory"])


def _accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason_code").isNull())


def flag_contact_collisions(spark, folder):
    t = _tables(spark, folder)
    return matching.flag_contact_collisions(_accepted(t.classified_feed()), t["directory"])


def load_warnings(spark, folder):
    t = _tables(spark, folder)
    classified = t.classified_feed()
    collisions = matching.flag_contact_collisions(_accepted(classified), t["directory"])
    return journals.load_warnings(classified, collisions)


def quarantine_json_rows(spark, folder, run_ts: datetime | None = None):
    t = _tables(spark, folder)
    return journals.quarantine_rows(t.classified_pages(), run_ts or t.default_run_ts())


def quarantine_feed_rows(spark, folder, run_ts: datetime | None = None):
    t = _tables(spark, folder)
    return journals.quarantine_rows(t.classified_feed(), run_ts or t.default_run_ts())


def json_fix_journal(spark, folder, run_ts: datetime | None = None):
    t = _tables(spark, folder)
    return journals.fix_journal(t.classified_pages(), run_ts or t.default_run_ts())


def feed_fix_journal(spark, folder, run_ts: datetime | None = None):
    t = _tables(spark, folder)
    return journals.fix_journal(t.classified_feed(), run_ts or t.default_run_ts())


# ---------------------------------------------------------------- dimensions and merges


def _accepted_names(t: Tables) -> DataFrame:
    cols = ["source_file", "row_number", "city", "category"]
    json_names = _accepted(t.classified_pages()).select(F.lit(0).alias("load_order"), *cols)
    feed_names = _accepted(t.classified_feed()).select(F.lit(1).alias("load_order"), *cols)
    return json_names.unionByName(feed_names)


def extend_city_dimension(spark, folder):
    t = _tables(spark, folder)
    return dimensions.extend_dimension(t["city_names"], _accepted_names(t), "city")


def extend_category_dimension(spark, folder):
    t = _tables(spark, folder)
    return dimensions.extend_dimension(t["category_names"], _accepted_names(t), "category")


def _extended_dims(t: Tables) -> tuple[DataFrame, DataFrame]:
    names = validation.stage(_accepted_names(t))
    cities = validation.stage(dimensions.extend_dimension(t["city_names"], names, "city"))
    categories = validation.stage(dimensions.extend_dimension(t["category_names"], names, "category"))
    return cities, categories


def _publish(store: DirectoryStore, plan) -> dict[str, DataFrame]:
    """Publish the tables that ``plan`` makes with a staging function, all as one version."""
    attempt = store.begin()
    attempt.write(plan(attempt.stage))
    attempt.commit()
    return attempt.read(attempt.written)


def _upserted(t: Tables, run_ts: datetime) -> dict[str, DataFrame]:
    """The directory after a page load, and the dimensions it refers to."""
    cities, categories = _extended_dims(t)
    batch = merge.directory_rows(_accepted(t.classified_pages()), cities, categories)
    merged = merge.upsert_companies(t["directory"], batch, run_ts)
    return {"directory": merged, "city_names": cities, "category_names": categories}


def upsert_companies(spark, folder, run_ts: datetime | None = None, store_root=None):
    """Merge accepted page records into the directory and publish it; ``action`` says what happened to each row."""
    t = _tables(spark, folder)
    tables = _upserted(t, run_ts or t.default_run_ts())
    return _publish(DirectoryStore(spark, store_root), lambda stage: tables)["directory"]


def replace_source(spark, folder, run_ts: datetime | None = None, store_root=None):
    """Replace the companies of the feed source by the newly accepted ones and publish the directory."""
    t = _tables(spark, folder)
    cities, categories = _extended_dims(t)
    batch = merge.directory_rows(_accepted(t.classified_feed()), cities, categories)
    merged = merge.replace_source(t["directory"], batch, run_ts or t.default_run_ts())
    tables = {"directory": merged, "city_names": cities, "category_names": categories}
    return _publish(DirectoryStore(spark, store_root), lambda stage: tables)["directory"]


def replace_journals(spark, folder, run_ts: datetime | None = None, store_root=None):
    """The quarantine journal after a page load, which publishes both journals with the directory."""
    t = _tables(spark, folder)
    _, published = loads.run_load(
        DirectoryStore(spark, store_root), t.state(), loads.plan_page_load, t["page_files"], t["city_aliases"],
        run_ts or t.default_run_ts(),
    )
    return published["reject_log"]


# ---------------------------------------------------------------- upkeep


def merge_twin_companies(spark, folder, run_ts: datetime | None = None, store_root=None):
    """Merge companies stored under several ids after a page load, and publish the directory.

    The table ``merged_companies`` keeps which id each removed one went into.
    """
    t = _tables(spark, folder)
    run_ts = run_ts or t.default_run_ts()

    def plan(stage):
        tables = _upserted(t, run_ts)
        return tables | upkeep.merge_twins(tables["directory"], run_ts, stage)

    return _publish(DirectoryStore(spark, store_root), plan)["directory"]


def page_load_overwrites(spark, folder):
    """Stored values that the landed pages replace or erase."""
    t = _tables(spark, folder)
    return upkeep.overwritten_values(_accepted(t.classified_pages()), t.full())


def reclean_directory(spark, folder, run_ts: datetime | None = None, store_root=None):
    """Clean every stored company by today's rules and publish directory, dimensions and fix journal."""
    t = _tables(spark, folder)
    run_ts = run_ts or t.default_run_ts()
    published = _publish(
        DirectoryStore(spark, store_root), lambda stage: upkeep.reclean(t.state(), t["city_aliases"], run_ts, stage)
    )
    return published["directory"]


def retry_rejected_records(spark, folder, run_ts=None, end_ts=None, store_root=None):
    """Load the quarantined records that pass today's rules; return the verdict on each record."""
    t = _tables(spark, folder)
    store = DirectoryStore(spark, store_root)
    state = loads.initial_state(t.state() | (store.read() or {}))
    _, published = loads.run_load(
        store, state, retries.plan_retry, state["reject_log"], t["city_aliases"], run_ts or t.default_run_ts(), end_ts
    )
    return published["retried_records"]


def outreach_contacts(spark, folder):
    """Companies that have a site or phone of their own, with only those contacts."""
    t = _tables(spark, folder)
    return analytics.outreach_contacts(t["directory"], t.full())


def append_run_ledger(spark, folder, run_ts: datetime | None = None, end_ts: datetime | None = None):
    """The ledger after a page load, computed without publishing anything."""
    t = _tables(spark, folder)
    run_ts = run_ts or t.default_run_ts()
    store = DirectoryStore(spark)
    outcome = loads.plan_page_load(
        t.state(), t["page_files"], t["city_aliases"], run_ts, end_ts or F.current_timestamp(),
        store.begin().stage,
    )
    return outcome.tables["load_ledger"]


# ---------------------------------------------------------------- end-to-end loads


def load_json_pages(spark, folder, run_ts=None, end_ts=None, store_root=None):
    t = _tables(spark, folder)
    store = DirectoryStore(spark, store_root)
    _, published = loads.run_load(
        store, t.state(), loads.plan_page_load, t["page_files"], t["city_aliases"],
        run_ts or t.default_run_ts(), end_ts,
    )
    return loads.last_ledger_row(published)


def load_review_feed(spark, folder, run_ts=None, end_ts=None, store_root=None):
    t = _tables(spark, folder)
    store = DirectoryStore(spark, store_root)
    _, published = loads.run_load(
        store, t.state(), loads.plan_feed_load, t["feed_files"], t["city_aliases"],
        run_ts or t.default_run_ts(), end_ts,
    )
    return loads.last_ledger_row(published)


def _full_load(t: Tables, store: DirectoryStore, state, run_ts, end_ts=None, feed_run_ts=None, feed_end_ts=None):
    _, after_pages = loads.run_load(
        store, state, loads.plan_page_load, t["page_files"], t["city_aliases"], run_ts, end_ts
    )
    _, after_feed = loads.run_load(
        store, loads.initial_state(after_pages), loads.plan_feed_load, t["feed_files"],
        t["city_aliases"], feed_run_ts or run_ts, feed_end_ts,
    )
    return after_feed


def full_directory_load(
    spark, folder, run_ts=None, end_ts=None, feed_run_ts=None, feed_end_ts=None, store_root=None
):
    """Load the pages, then the feeds against the result; return both ledger rows.

    ``run_ts`` and ``end_ts`` are the page load's times and ``feed_run_ts`` and
    ``feed_end_ts`` the feed load's, which starts at ``run_ts`` by default.
    """
    t = _tables(spark, folder)
    store = DirectoryStore(spark, store_root)
    before = t["load_ledger"].agg(F.max("id").alias("m"))
    published = _full_load(
        t, store, t.state(), run_ts or t.default_run_ts(), end_ts, feed_run_ts, feed_end_ts
    )
    ledger = published["load_ledger"]
    return attach_row(ledger, before).filter(F.col("id") > F.coalesce(F.col("m"), F.lit(0))).drop("m").orderBy("id")


def directory_versions(spark, folder, run_ts=None, store_root=None):
    """Load pages and feeds into a store, and list what each of its versions published."""
    t = _tables(spark, folder)
    store = DirectoryStore(spark, store_root)
    _full_load(t, store, t.state(), run_ts or t.default_run_ts())
    return store.versions()


def restart_interrupted_load(spark, folder, run_ts=None, end_ts=None, store_root=None):
    """Run a page load again after an attempt that stopped before it was published.

    What a stopped attempt has written lies in a folder of its own that no
    commit names, so the restart begins from the tables that readers see and
    publishes one complete version.
    """
    t = _tables(spark, folder)
    store = DirectoryStore(spark, store_root)
    visible = t.state() | (store.read() or {})
    _, published = loads.run_load(
        store, loads.initial_state(visible), loads.plan_page_load, t["page_files"],
        t["city_aliases"], run_ts or t.default_run_ts(), end_ts,
    )
    return published["directory"]


COMPARED_TABLES = ("directory", "city_names", "category_names", "reject_log", "fix_log")


def reload_consistency_check(spark, folder, run_ts=None, store_root=None):
    """Load everything twice; list rows that differ between the two published versions.

    Timestamps are ignored. The correct result is empty.
    """
    t = _tables(spark, folder)
    store = DirectoryStore(spark, store_root)
    first_ts = run_ts or t.default_run_ts()
    first = _full_load(t, store, t.state(), first_ts)
    second = _full_load(t, store, loads.initial_state(first), first_ts + timedelta(days=1))
    out = None
    for name in COMPARED_TABLES:
        a = first[name].drop("created_at", "updated_at")
        b = second[name].drop("created_at", "updated_at").select(*a.columns)
        rows = a.exceptAll(b).select(
            F.lit(name).alias("table_name"), F.lit("first").alias("side"),
            F.to_json(F.struct(*a.columns)).alias("row_json"),
        ).unionByName(
            b.exceptAll(a).select(
                F.lit(name).alias("table_name"), F.lit("second").alias("side"),
                F.to_json(F.struct(*a.columns)).alias("row_json"),
            )
        )
        out = rows if out is None else out.unionByName(rows)
    return out



# ---------------------------------------------------------------- logged searches


def search_match_totals(spark, folder):
    t = _tables(spark, folder)
    return search.search_match_totals(t.full(), t["search_requests"])


def search_request_stats(spark, folder):
    """How often each search was asked, and how many companies it finds."""
    t = _tables(spark, folder)
    return search.search_request_stats(t.full(), t["search_requests"])


def search_request_batch(spark, folder):
    t = _tables(spark, folder)
    return search.search_request_batch(t.full(), t["search_requests"])


# ---------------------------------------------------------------- streams


def streaming_page_ingest(spark, folder, store_root=None):
    """Load landed page files as a stream, one run per file; return the final directory."""
    from registrar.streaming import ingest

    t = _tables(spark, folder)
    store = DirectoryStore(spark, store_root)
    ingest.run_page_stream(spark, folder, store, t.state(), t["city_aliases"])
    published = store.read()
    return (published or t.state())["directory"]


def streaming_feed_ingest(spark, folder, store_root=None):
    """Load landed CSV feeds as a stream; return the final directory."""
    from registrar.streaming import ingest

    t = _tables(spark, folder)
    store = DirectoryStore(spark, store_root)
    ingest.run_feed_stream(spark, folder, store, t.state(), t["city_aliases"])
    published = store.read()
    return (published or t.state())["directory"]


def streaming_reject_counts(spark, folder, sink=None):
    """Running counts of rejected page records per file and reason, from a stream."""
    from registrar.operators.joins import checkpoint_dir
    from registrar.streaming import ingest
    import uuid

    t = _tables(spark, folder)
    sink = sink or f"{checkpoint_dir(spark).rstrip('/')}/reject-counts-{uuid.uuid4().hex}"
    return ingest.run_reject_count_stream(spark, folder, sink, t["city_aliases"])
