"""A versioned store of directory tables with all-or-nothing publishing.

Parquet has no transactions, so a load writes every table of the new version
into a fresh attempt folder and only then writes a small commit record naming
that folder. Readers take the committed version with the highest number, so
a stopped or failed attempt is never visible and the previous version stays
readable throughout. A version may hold some of the tables only; the others
stay as the latest version that has them. Nothing is ever overwritten or
deleted: an interrupted attempt's folder is simply never committed.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.operators.joins import checkpoint_dir

STATE_TABLES = (
    "directory",
    "city_names",
    "category_names",
    "reject_log",
    "fix_log",
    "load_ledger",
)
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("ledger_id", T.LongType()),
        T.StructField("companies", T.LongType()),
        T.StructField("stream", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("stopped_at", T.LongType()),
        T.StructField("stopped_file", T.StringType()),
    ]
)


class StaleAttemptError(RuntimeError):
    """Another load was committed after this attempt had read its tables."""


@dataclass(frozen=True)
class Batch:
    """The micro-batch a version came from, and where loading it stopped, if it did.

    ``stream`` is the stream's checkpoint folder, which tells streams on one
    store apart. ``stopped_at`` (microseconds) and ``stopped_file`` name the
    first file that is not loaded yet.
    """

    stream: str
    batch_id: int
    stopped_at: int | None = None
    stopped_file: str | None = None


class Attempt:
    """One load attempt: a private folder that becomes a version when committed."""

    def __init__(self, store: "DirectoryStore"):
        self.store = store
        self.folder = f"{store.root}/versions/{uuid.uuid4().hex}"
        self.written: list[str] = []
        self.base = store.latest_version()

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table of the attempt and continue from the written copy.

        Cuts the lineage at a shared folder, so later stages (and a lost
        executor) re-read the table instead of recomputing it.
        """
        path = f"{self.folder}/_staging/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.store.spark.read.parquet(path)

    def read(self, names) -> dict[str, DataFrame]:
        """Tables this attempt has written, read back as they would be published."""
        return {n: self.store.spark.read.parquet(f"{self.folder}/{n}") for n in names}

    def write(self, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.folder}/{name}")
            self.written.append(name)

    def commit(self, batch: Batch | None = None) -> int:
        """Publish the attempt as the next version; the commit record is written last.

        ``batch`` records which stream micro-batch the version came from, so a
        replayed micro-batch can see what was already published. Fails if
        another load has committed since this attempt began, because its tables
        would be missing from this version.
        """
        version = self.base + 1
        if self.store.latest_version() != self.base:
            raise StaleAttemptError(f"version {version} was committed by another load")
        tables = self.read(self.written)
        ledger_id = tables["load_ledger"].agg(F.max("id")).first()[0] if "load_ledger" in tables else None
        companies = tables["directory"].count() if "directory" in tables else None
        source = astuple(batch) if batch else (None,) * 4
        record = self.store.spark.createDataFrame(
            [(version, self.folder, list(self.written), ledger_id, companies, *source)], COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("errorifexists").json(f"{self.folder}/_commit")
        self.store.move_commit(f"{self.folder}/_commit", version)
        return version


class DirectoryStore:
    """Committed versions of the directory tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = f"{checkpoint_dir(spark).rstrip('/')}/registrar-store-{uuid.uuid4().hex}"
        self.root = root.rstrip("/")

    def move_commit(self, record: str, version: int) -> None:
        """Make a commit record visible under its version, which no other record may have taken.

        Renaming fails if the target exists, so of two loads that commit at the
        same moment only one succeeds.
        """
        hadoop, gateway = self.spark._jvm.org.apache.hadoop.fs, self.spark._sc._gateway
        source, target = hadoop.Path(record), hadoop.Path(f"{self.root}/commits/{version:012d}")
        conf = self.spark._jsc.hadoopConfiguration()
        target.getFileSystem(conf).mkdirs(target.getParent())
        files = hadoop.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf)
        try:
            files.rename(source, target, gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception.getClass()):
                raise
            raise StaleAttemptError(f"version {version} was committed by another load") from error

    def commits(self) -> DataFrame | None:
        """All commit records, each with the time when it was written."""
        try:
            records = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return records.select("*", F.col("_metadata.file_modification_time").alias("committed_at"))

    def versions(self) -> DataFrame | None:
        """What each committed version published, one row per version; None before the first.

        Gives the last ledger row that the version added, if it added any, and
        its number of companies. The ledger only grows, so its latest state has
        the rows of all versions.
        """
        commits, tables = self.commits(), self.read()
        if tables is None:
            return None
        ledger = tables["load_ledger"].withColumnRenamed("id", "ledger_id")
        return commits.join(ledger, "ledger_id", "left").select(
            "version", "ledger_id", "source", "started_at", "finished_at", "committed_at", "companies",
            "rows_inserted", "rows_updated", "rows_rejected",
        )

    def latest_version(self) -> int:
        commits = self.commits()
        return (commits.agg(F.max("version")).first()[0] or 0) if commits is not None else 0

    def published_batch(self, stream: str, batch_id: int) -> Batch | None:
        """What was last published of a stream's micro-batch; None if nothing was."""
        commits = self.commits()
        if commits is None:
            return None
        own = commits.filter((F.col("stream") == stream) & (F.col("batch_id") == batch_id))
        last = own.orderBy(F.col("version").desc()).first()
        return last and Batch(stream, batch_id, last["stopped_at"], last["stopped_file"])

    def begin(self) -> Attempt:
        return Attempt(self)

    def read(self) -> dict[str, DataFrame] | None:
        """Each table as the latest version that holds it published it; None before the first."""
        commits = self.commits()
        if commits is None:
            return None
        written = commits.select("version", "folder", F.explode("tables").alias("name"))
        latest = written.groupBy("name").agg(F.max_by("folder", "version").alias("folder")).collect()
        return {t["name"]: self.spark.read.parquet(f"{t['folder']}/{t['name']}") for t in latest}
