"""CSV review feeds: a header line, then records, one file per table row.

Spark's CSV reader drops blank lines and cannot number records the way the
feed counts them, both of which the quarantine journal needs. Each file body
is therefore split into records with one quote-aware regular expression and
into fields with another, all inside native expressions. The header binds
columns by name, so reordered or extra columns still land in the right place.
One file is one row; it is cut into stretches of whole records, which are then
spread over the cluster, so that several tasks work on one large feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.functions.text import trim_whitespace
from registrar.sources.tables import spread_files

# Repetitions are possessive: they never look back, so a field or a record may be
# of any length without deepening the matcher's stack.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD = "(?:" + _QUOTED + "(?=[,\\r\\n]|\\z)|[^,\\r\\n]*+)"
_FIELDS = _FIELD + "(?:," + _FIELD + ")*+"
_RECORD_END = "(?:\\r\\n|\\n|\\r|\\z)"
# One record: fields separated by commas, ended by CR LF, LF, CR or the end.
# A final line break leaves one empty match at the end, which is dropped.
RECORD_PATTERN = "(" + _FIELDS + ")" + _RECORD_END
# Records that one task takes at a time.
STRETCH = 10_000
# One field of a record prefixed with a comma: every match consumes its comma,
# so empty fields are never skipped.
FIELD_PATTERN = ",(" + _QUOTED + "(?=,|\\z)|[^,]*+)"


def json_string(c: Column) -> Column:
    """A string as a JSON literal (quoted and escaped), or ``null``."""
    return F.regexp_extract(F.to_json(F.array(c)), "^(?s)\\[(.*)\\]\\z", 1)


def unquote(c: Column) -> Column:
    """Remove surrounding quotes of a quoted field and undouble inner quotes."""
    quoted = c.rlike('^"(?s:.*)"\\z')
    inner = F.regexp_replace(F.regexp_extract(c, '^"((?s:.*))"\\z', 1), '""', '"')
    return F.when(quoted, inner).otherwise(c)


def split_fields(record: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), unquote
    )


def _without_mark(body: Column) -> Column:
    return F.regexp_replace(body, "^\\x{FEFF}", "")


def _records(text: Column) -> Column:
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    # The regex always ends with one empty match at the end of the text.
    return F.slice(records, 1, F.greatest(F.size(records) - 1, F.lit(0)))


def split_records(body: Column) -> Column:
    """All records of a feed, the header first, each as its text.

    One leading U+FEFF is dropped. Records end at CR LF, LF or CR outside
    double quotes; a quoted field may hold commas, line breaks and doubled
    quotes.
    """
    return _records(_without_mark(body))


def has_bad_quotes(body: Column) -> Column:
    """Whether quotes stand anywhere but around a whole field and doubled inside it.

    Sound quoted fields are taken out from left to right. The first unsound one
    stays, and with it at least one quote.
    """
    sound = "(?<![^,\\r\\n])" + _QUOTED + "(?![^,\\r\\n])"
    return F.contains(F.regexp_replace(_without_mark(body), sound, ""), F.lit('"'))


def feed_headers(feed_files: DataFrame) -> DataFrame:
    """Per file: ``file_name``, the column names of its ``header`` (none if it is empty) and its ``body``."""
    first = F.regexp_extract(_without_mark(F.col("body")), RECORD_PATTERN, 1)
    empty = F.coalesce(_without_mark(F.col("body")) == "", F.lit(True))
    header = F.when(empty, F.array().cast("array<string>")).otherwise(split_fields(first))
    return feed_files.select("file_name", header.alias("header"), "body")


def _stretches(feed_files: DataFrame, size: int) -> DataFrame:
    """Each feed in stretches of ``size`` records: ``file_name, header, stretch, records``.

    Only record ends are looked for before the stretches are dealt to tasks.
    """
    pattern = "(?:" + _FIELDS + _RECORD_END + "){1," + str(size) + "}+"
    found = F.regexp_extract_all(_without_mark(F.col("body")), F.lit(pattern), F.lit(0))
    # As with records, an empty match ends the list; an empty file has nothing else.
    found = F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(1)))
    cut = feed_headers(feed_files).select("file_name", "header", F.posexplode_outer(found).alias("stretch", "text"))
    return spread_files(cut, "stretch").select("file_name", "header", "stretch", _records(F.col("text")).alias("records"))


def _raw_json(header: Column, fields: Column) -> Column:
    pairs = F.transform(
        header,
        lambda name, i: F.concat(
            json_string(name), F.lit(":"), json_string(F.try_element_at(fields, i + 1))
        ),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def records_and_headers(feed_files: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """All records of the feeds, each file's header among them.

    Has the columns of :func:`read_csv_feed` and ``all_blank`` (every field
    within the header's width is NULL or white space). The header is row 1, or
    has no ``row_number`` if the file is empty, and only there ``origin`` holds
    the column names. Tasks take ``stretch`` records of a file at a time.
    """
    exploded = _stretches(feed_files, stretch).select(
        F.col("file_name").alias("source_file"), "header", "stretch", F.posexplode_outer("records").alias("at", "record")
    )
    position = F.col("stretch").cast("long") * stretch + F.col("at")
    exploded = exploded.withColumns({"pos": position, "fields": split_fields(F.col("record"))})
    header, fields = F.col("header"), F.col("fields")
    width = F.size(header)
    bound = F.slice(fields, 1, F.greatest(width, F.lit(1)))
    cols = [F.col("source_file"), (F.col("pos") + 1).alias("row_number")]
    for name in rules.FEED_COLUMNS:
        idx = F.array_position(header, F.lit(name)).cast("int")
        cols.append(F.when(idx > 0, F.try_element_at(fields, idx)).alias(name))
    blank = F.forall(bound, lambda x: F.coalesce(trim_whitespace(x) == "", F.lit(True)))
    origin = F.when(F.coalesce("pos", F.lit(0)) == 0, header)
    return exploded.select(*cols, _raw_json(header, fields).alias("raw"), blank.alias("all_blank"), origin.alias("origin"))


def feed_records(feed_files: DataFrame) -> DataFrame:
    """One row per data record with the nine bound fields, ``raw`` and ``all_blank``."""
    return records_and_headers(feed_files).filter("row_number > 1").drop("origin")


def read_csv_feed(feed_files: DataFrame) -> DataFrame:
    """Read the CSV feeds into one row per record, columns bound by header name.

    row_number counts records with the header as 1, so a quoted line break
    does not advance it. Blank lines are records: '' in the first header
    column and NULL elsewhere. A column absent from the header, or a field
    absent from a short record, gives NULL; fields past the header's width
    are dropped. raw is the record as a JSON object of header name to field.
    """
    return feed_records(feed_files).drop("all_blank")


def check_feed_columns(feed_files: DataFrame, expected=rules.FEED_COLUMNS) -> DataFrame:
    """Per feed file: is the header exactly the expected columns, in order?

    missing lists expected names absent from the header, in expected order;
    extra lists header names that are not expected, in header order with
    repeats; reordered is true for the same set of names in another order.
    Case and white space matter. A wrong header is reported, not fatal.
    """
    return header_verdicts(feed_headers(feed_files), expected)


def header_verdicts(headers: DataFrame, expected=rules.FEED_COLUMNS) -> DataFrame:
    """The verdicts of :func:`check_feed_columns` on rows of ``file_name, header``."""
    exp = F.array(*[F.lit(c) for c in expected])
    h = F.col("header")
    ok = h == exp
    return headers.select(
        "file_name",
        "header",
        ok.alias("ok"),
        F.filter(exp, lambda x: ~F.array_contains(h, x)).alias("missing"),
        F.filter(h, lambda x: ~F.array_contains(exp, x)).alias("extra"),
        ((F.array_sort(F.array_distinct(h)) == F.array_sort(exp)) & ~ok).alias("reordered"),
    )
