"""Continuous ingest of landing files with Structured Streaming.

A landing table (rows of file_name, body, arrived_at) is read as a file
stream. Every micro-batch is loaded with ``foreachBatch`` on the latest
published version and published as a new version whose commit record names
the micro-batch, so a micro-batch replayed after a failure is recognised and
skipped. The stream's checkpoint records which landing files were consumed,
so a restart neither skips nor reloads a file. Several streams can share one
store, because commit records also name the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from registrar.operators.cleaning import clean_records
from registrar.operators.joins import checkpoint_dir
from registrar.operators.validation import classify_json
from registrar.plans.arrivals import arrivals, plan_page_arrivals
from registrar.plans.loads import guard_constraints, plan_feed_load
from registrar.sources.pages import is_page_file, page_items, parsed_pages, with_page
from registrar.sources.store import Batch, DirectoryStore
from registrar.sources.tables import table_path

LANDING_SCHEMA = "file_name string, body string, arrived_at timestamp"


class StreamStopped(RuntimeError):
    """A landed page file could not be parsed; files before it were published."""


def landing_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The landing table ``<folder>/<table>.parquet`` as a stream of landed files.

    A table that is a folder of part files is watched itself, so parts added
    later are picked up. A table of a single file is picked out of its folder.
    """
    stream = spark.readStream.schema(LANDING_SCHEMA)
    path = table_path(folder, table)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _position() -> Column:
    """A landed file's place in the order of arrival."""
    return F.struct(F.unix_micros("arrived_at").alias("at"), F.col("file_name").alias("name"))


def _split_at_first_bad_page(batch: DataFrame) -> tuple[DataFrame, Row | None]:
    """Files before the first unparsable page file, and that file's position."""
    pages = batch.filter(is_page_file(F.col("file_name")))
    bad = with_page(pages, F.lit(True)).filter("not valid").agg(F.min(_position()).alias("b")).first()["b"]
    return (batch if bad is None else batch.filter(_position() < _at(bad["at"], bad["name"]))), bad


def _at(micros: int | None, name: str) -> Column:
    return F.struct(F.lit(micros).cast("long").alias("at"), F.lit(name).alias("name"))


def _run(stream: DataFrame, location: str, load: Callable[[DataFrame, int], None]) -> None:
    """Load all micro-batches that have landed."""
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", location)
    writer.trigger(availableNow=True).start().awaitTermination()


def _page_loader(
    store: DirectoryStore, location: str, publish: Callable[[DataFrame, Batch], None]
) -> Callable[[DataFrame, int], None]:
    """Publish the page files of a micro-batch up to the first bad one, and stop there.

    The commit names the file at which it stopped. A restarted stream gets the
    same micro-batch again and goes on from that file, or stops again if it is
    still bad.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        before = store.published_batch(location, batch_id)
        if before is not None:
            if before.stopped_file is None:
                return
            batch = batch.filter(_position() >= _at(before.stopped_at, before.stopped_file))
        good, bad = _split_at_first_bad_page(batch)
        if not arrivals(good).isEmpty():
            publish(good, Batch(location, batch_id, *(bad or ())))
        if bad is not None:
            raise StreamStopped(f"page file {bad['name']} cannot be parsed; the stream stops here")

    return load


def _location(spark: SparkSession, given: str | None, kind: str) -> str:
    return (given or f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}").rstrip("/")


def run_page_stream(
    spark: SparkSession,
    folder: str,
    store: DirectoryStore,
    initial_state: dict[str, DataFrame],
    aliases: DataFrame,
    checkpoint_location: str | None = None,
    table: str = "page_files",
) -> None:
    """Load landing page files as they arrive until no file is left unprocessed.

    Every file is loaded as its own run on the directory the earlier files
    left (see :func:`plan_page_arrivals`). An unparsable page file stops the
    stream after publishing the files that arrived before it; a restart goes
    on from that file.
    """
    location = _location(spark, checkpoint_location, "page-stream")

    def publish(files: DataFrame, batch: Batch) -> None:
        state = store.read() or initial_state
        attempt = store.begin()
        outcome = plan_page_arrivals(state, files, aliases, attempt.stage)
        attempt.write(outcome.tables)
        published = attempt.read(("directory", "city_names", "category_names"))
        guard_constraints(state, published, outcome.written(published["directory"]))
        attempt.commit(batch)

    _run(landing_stream(spark, folder, table), location, _page_loader(store, location, publish))


def run_feed_stream(
    spark: SparkSession,
    folder: str,
    store: DirectoryStore,
    initial_state: dict[str, DataFrame],
    aliases: DataFrame,
    checkpoint_location: str | None = None,
    table: str = "feed_files",
) -> None:
    """Load landing CSV feeds as they arrive; each micro-batch is one feed load.

    A load adds to the companies of earlier feeds and is checked against them.
    A file that lands again replaces what it loaded before.
    """
    location = _location(spark, checkpoint_location, "feed-stream")

    def load(batch: DataFrame, batch_id: int) -> None:
        if store.published_batch(location, batch_id) is not None or batch.isEmpty():
            return
        state = store.read() or initial_state
        run_ts = batch.agg(F.max("arrived_at")).first()[0]
        attempt = store.begin()
        outcome = plan_feed_load(
            state, batch, aliases, run_ts, F.current_timestamp(), attempt.stage, by_file=True
        )
        ordered = {k: v for k, v in outcome.tables.items() if k != "load_ledger"}
        ordered["load_ledger"] = outcome.tables["load_ledger"]
        attempt.write(ordered)
        published = attempt.read(("directory", "city_names", "category_names"))
        guard_constraints(state, published, outcome.written(published["directory"]))
        attempt.commit(Batch(location, batch_id))

    _run(landing_stream(spark, folder, table), location, load)


def file_reject_counts(batch: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rejected page records per file and reason, each file validated on its own."""
    cleaned = clean_records(page_items(parsed_pages(batch)), aliases)
    classified = classify_json(cleaned, scope=("source_file",))
    return (
        classified.filter(F.col("reason_code").isNotNull())
        .groupBy("source_file", "reason_code")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )


def run_reject_count_stream(
    spark: SparkSession,
    folder: str,
    sink: str,
    aliases: DataFrame,
    checkpoint_location: str | None = None,
    table: str = "page_files",
) -> DataFrame:
    """Keep running counts of rejected page records per file and reason.

    Each micro-batch publishes the counts so far as a new version under
    ``sink``. Late files are counted when they arrive; nothing is dropped for
    lateness.
    """
    location = _location(spark, checkpoint_location, "reject-stream")
    store = DirectoryStore(spark, sink)

    def publish(files: DataFrame, batch: Batch) -> None:
        attempt = store.begin()
        counts = running_reject_counts(store).unionByName(file_reject_counts(files, aliases))
        counts = counts.groupBy("source_file", "reason_code").agg(F.sum("n_rows").alias("n_rows"))
        attempt.write({"reject_counts": counts})
        attempt.commit(batch)

    _run(landing_stream(spark, folder, table), location, _page_loader(store, location, publish))
    return running_reject_counts(store)


def running_reject_counts(store: DirectoryStore) -> DataFrame:
    """The counts of all committed micro-batches per file and reason."""
    published = store.read()
    if published is None:
        return store.spark.createDataFrame([], "source_file string, reason_code string, n_rows bigint")
    return published["reject_counts"]
