"""JSON page exports: one envelope per file, ``{page, per_page, total, items}``.

The landing folder arrives as a table of ``(file_name, body, arrived_at)``.
The envelope is declared and nothing is inferred. Each item is a VARIANT, so
every item member may hold any JSON type, and unknown members survive for the
quarantine journal. A VARIANT has a size limit; a page beyond it is read item
by item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import rules
from registrar.sources.tables import spread_files

# Members of a page and how each is read.
PAGE_ENVELOPE = {
    "page": "variant",
    "per_page": "variant",
    "total": "variant",
    "items": "array<variant>",
}
# Bytes of the largest body that is parsed as one value; the format ends at 128 MiB.
MAX_WHOLE_BODY = 120_000_000
# Declared item members, all read as text.
ITEM_FIELDS = rules.FEED_COLUMNS

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


class NoPageFilesError(RuntimeError):
    """No file of the landing folder is named like a page export."""


def is_page_file(name: Column) -> Column:
    return F.coalesce(name.rlike(rules.PAGE_FILE_PATTERN), F.lit(False))


def variant_is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return F.coalesce(t.startswith("DECIMAL") | t.isin(*NUMERIC_VARIANT_TYPES), F.lit(False))


def _strip_fraction_zeros(s: Column) -> Column:
    """Drop trailing zeros of a plain decimal's fraction, and a bare dot."""
    no_zeros = F.regexp_replace(s, "(\\.[0-9]*?)0+\\z", "$1")
    return F.regexp_replace(no_zeros, "\\.\\z", "")


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings unchanged, numbers in shortest decimal form.

    Integral numbers carry no fraction (5.0 gives 5), true and false stay as
    such, null or an absent member gives NULL, and arrays or objects give
    their JSON text.
    """
    t = F.schema_of_variant(v)
    plain = v.cast("string")
    is_float = t.isin("DOUBLE", "FLOAT")
    float_text = F.coalesce(
        _strip_fraction_zeros(F.try_variant_get(v, "$", "decimal(38,18)").cast("string")), plain
    )
    decimal_text = _strip_fraction_zeros(plain)
    return (
        F.when(is_float, float_text)
        .when(F.coalesce(t.startswith("DECIMAL"), F.lit(False)), decimal_text)
        .otherwise(plain)
    )


def accept_repeated_members(page_files: DataFrame) -> None:
    """Let the session's JSON parser take repeated member names, of which the last counts."""
    page_files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def before_zero(body: Column) -> Column:
    """A text as the first element of a JSON array whose second element is 0."""
    return F.concat(F.lit("["), body, F.lit(",0]"))


def ends_in_zero(array: Column) -> Column:
    """Whether a parsed array has just two elements, the second being 0."""
    second, third = F.try_variant_get(array, "$[1]", "int"), F.try_variant_get(array, "$[2]", "variant")
    return F.coalesce((second == 0) & third.isNull(), F.lit(False))


def with_page(files: DataFrame, wanted: Column) -> DataFrame:
    """Add ``valid`` and ``doc`` to the wanted rows: is ``body`` one JSON value, and its page members.

    The body is parsed as the first of two array elements. If it ends early or
    holds more than one value, the second is missing or elsewhere. Members are
    NULL where they are absent or the body is no object. Of repeated members
    the last counts; only beyond ``MAX_WHOLE_BODY``, the last ``items`` that is
    an array does.
    """
    accept_repeated_members(files)
    body = before_zero(F.col("body"))
    small = F.octet_length("body") <= MAX_WHOLE_BODY
    members = ", ".join(f"{name}: {kind}" for name, kind in PAGE_ENVELOPE.items())
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = files.select(
        "*",
        F.when(wanted & small, F.try_parse_json(body)).alias("__whole"),
        F.when(
            wanted & ~small & (F.json_array_length(body) == 2),
            F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<struct<{members}>>", strict),
        ).alias("__parts"),
    )
    whole, parts = F.col("__whole"), F.col("__parts")
    fields = [
        F.coalesce(F.try_variant_get(whole, f"$[0].{name}", kind), F.get(parts, F.lit(0))[name]).alias(name)
        for name, kind in PAGE_ENVELOPE.items()
    ]
    no_object = ~small & (F.json_array_length(body) == 2) & F.json_object_keys("body").isNull()
    valid = ends_in_zero(whole) | parts.isNotNull() | F.coalesce(no_object, F.lit(False))
    valid = F.when(wanted, valid).alias("valid")
    return parsed.select(*files.columns, valid, F.struct(*fields).alias("doc")).withColumn("doc", F.when(F.col("valid"), F.col("doc")))


def parsed_pages(page_files: DataFrame) -> DataFrame:
    """Matching page files with their parsed members; a malformed body fails the job.

    Files not named ``page_<digits>.json`` are left out before parsing, so a
    stray temporary file never stops a load.
    """
    # The name test also guards the parse itself: Catalyst may infer and
    # reorder filters (for example from the explode of items), and a stray
    # file must never reach the strict parser.
    matching = is_page_file(F.col("file_name"))
    docs = with_page(spread_files(page_files.filter(matching)), matching)
    broken = F.raise_error(F.concat(F.lit("not valid JSON: page file "), F.col("file_name")))
    doc = F.when(matching & ~F.col("valid"), broken).otherwise(F.col("doc"))
    return docs.select("file_name", doc.alias("doc")).select(
        "file_name", *[F.col("doc")[name].alias(name) for name in PAGE_ENVELOPE]
    )


def require_page_files(page_files: DataFrame) -> None:
    """Fail when no landing file is named like a page export.

    Reads only the file names, so the check costs one narrow scan.
    """
    if page_files.filter(is_page_file(F.col("file_name"))).select("file_name").isEmpty():
        raise NoPageFilesError("no file in the landing folder matches page_<digits>.json")


def item_fields(item: Column) -> list[Column]:
    """The nine fields of an item as text; all NULL if it is no object."""
    return [variant_text(F.variant_get(item, "$." + name, "variant")).alias(name) for name in ITEM_FIELDS]


def page_items(pages: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its 1-based position."""
    return items_and_totals(pages).filter("row_number is not null").drop("origin")


def items_and_totals(pages: DataFrame) -> DataFrame:
    """Items as :func:`page_items` gives them, with each page's declared total in ``origin``.

    The total stands at a page's first row. A page without items has one row
    that has no ``row_number``.
    """
    total = F.when(variant_is_number(F.col("total")), F.try_variant_get("total", "$", "bigint"))
    exploded = pages.select(
        F.col("file_name").alias("source_file"), total.alias("declared_total"), F.posexplode_outer("items").alias("pos", "item")
    )
    item = F.col("item")
    return exploded.select(
        "source_file",
        (F.col("pos") + 1).cast("long").alias("row_number"),
        *item_fields(item),
        variant_is_number(F.variant_get(item, "$.reviews_count", "variant")).alias("reviews_is_number"),
        F.to_json(item).alias("raw"),
        F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("declared_total")).alias("origin"),
    )


def first_total(rows: DataFrame) -> DataFrame:
    """One row: the number of ``items_read``, and the first declared total in file order and its file."""
    declared = F.when(F.col("origin").isNotNull(), F.struct(F.col("source_file").alias("file"), F.col("origin").alias("total")))
    found = rows.agg(F.count("row_number").alias("items_read"), F.min(declared).alias("first"))
    return found.select("items_read", F.col("first.total").alias("declared_total"), F.col("first.file").alias("declared_in"))


def read_json_pages(page_files: DataFrame, check: bool = True) -> DataFrame:
    """Read the JSON landing folder into one row per page item.

    Columns: source_file, row_number, the nine item fields as text,
    reviews_is_number and raw (the item as JSON). A page without ``items`` or
    with ``"items": null`` gives no rows. Fails when no file matches the page
    name pattern, or when a matching body is not valid JSON.
    """
    if check:
        require_page_files(page_files)
    return page_items(parsed_pages(page_files))


def _integral(v: Column) -> Column:
    as_long = F.try_variant_get(v, "$", "bigint")
    as_dec = F.try_variant_get(v, "$", "decimal(38,18)")
    return F.when(variant_is_number(v) & (as_dec == as_long.cast("decimal(38,18)")), as_long)


def page_file_validation(page_files: DataFrame) -> DataFrame:
    """Check every landing file before a load, without failing on any of them.

    name_ok: the name matches the page pattern. parses: the body is one valid
    JSON value. has_items: an object whose ``items`` is an array. item_count,
    declared_total (a JSON number only), page and per_page (integral numbers).
    blocks_load: a page-named file that does not parse, which stops a load.
    """
    name_ok = is_page_file(F.col("file_name"))
    staged = with_page(page_files, F.lit(True)).select(
        "file_name", name_ok.alias("name_ok"), F.col("valid").alias("parses"), "doc"
    )
    doc = F.col("doc")
    total = doc["total"]
    return staged.select(
        "file_name",
        "name_ok",
        "parses",
        doc["items"].isNotNull().alias("has_items"),
        F.coalesce(F.size(doc["items"]), F.lit(0)).cast("long").alias("item_count"),
        F.when(variant_is_number(total), F.try_variant_get(total, "$", "bigint")).alias("declared_total"),
        _integral(doc["page"]).alias("page"),
        _integral(doc["per_page"]).alias("per_page"),
        (F.col("name_ok") & ~F.col("parses")).alias("blocks_load"),
    )


def reconcile_declared_total(page_files: DataFrame) -> DataFrame:
    """Compare the first declared ``total`` with the number of items read.

    items_read counts every item of every matching page, repeats included.
    declared_total comes from the first file in name order whose total is a
    JSON number. A mismatch is reported, not raised.
    """
    pages = parsed_pages(page_files)
    sizes = pages.select(
        F.col("file_name").alias("source_file"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n"),
        F.when(variant_is_number(F.col("total")), F.try_variant_get("total", "$", "bigint")).alias("total"),
    )
    declared = F.when(F.col("total").isNotNull(), F.struct("source_file", "total"))
    found = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("items_read"), F.min(declared).alias("first"))
    return found.select(
        "items_read",
        F.col("first.total").alias("declared_total"),
        F.col("first.source_file").alias("declared_in"),
        (F.col("first.total") == F.col("items_read")).alias("matches"),
    )
