"""Expressions for text repair: encoding, white space and fix records.

Rules are written as Spark SQL expression text over column names and turned
into columns with one ``F.expr`` each. A cleaning pass has a few hundred
nested expressions; building them as text costs one call into the JVM per
column instead of one per function, and the result is the same native,
code-generated expression tree.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar import rules

FIX_TYPE = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("fix_code", T.StringType()),
        T.StructField("old_value", T.StringType()),
        T.StructField("new_value", T.StringType()),
    ]
)
FIXES_TYPE = T.ArrayType(FIX_TYPE)
FIXES_DDL = "array<struct<field:string,fix_code:string,old_value:string,new_value:string>>"
EMPTY_FIXES = f"cast(array() as {FIXES_DDL})"


def raw_literal(text: str) -> str:
    """A SQL raw string literal (no escape processing), for regular expressions."""
    if "'" in text:
        raise ValueError("raw literals cannot hold a single quote")
    return "r'" + text + "'"


def literal(text: str) -> str:
    """A SQL string literal with quotes and backslashes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def regex_class_escape(chars: str) -> str:
    """Escape characters so they can sit inside a Java regex character class."""
    out = []
    for ch in chars:
        if ch in "\\]^-[&":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def class_within(span: str, chars: str) -> str:
    """A class of the characters ``chars``, all of which are in ``span``; both as inner text of classes.

    A regular expression tests the members of a class one after the other. A
    span of few ranges without common letters rules these out at once.
    """
    return f"[{span}&&[{chars}]]"


WHITESPACE_SPAN = "\\t-\\r \\x{A0}\\x{1680}-\\x{FEFF}"
WHITESPACE = class_within(WHITESPACE_SPAN, rules.WHITESPACE_CLASS[1:-1])


@lru_cache(maxsize=1)
def cp1251_high_table() -> tuple[str, str]:
    """The 128 characters CP1251 assigns to bytes 0x80-0xFF, and Latin-1's.

    Translating the first string into the second and encoding as ISO-8859-1
    yields the CP1251 bytes of a text. Byte 0x98 is unassigned in CP1251; it is
    represented by U+0098 so that the second byte of a UTF-8 ``И`` survives.
    """
    cp = []
    for b in range(0x80, 0x100):
        if b == 0x98:
            cp.append("\x98")
        else:
            cp.append(bytes([b]).decode("cp1251"))
    latin = bytes(range(0x80, 0x100)).decode("latin-1")
    return "".join(cp), latin


# ---------------------------------------------------------------- SQL text builders


def fix_sql(field: str, code: str, old: str, new: str) -> str:
    """One fix record: which field changed, how, and its value before and after."""
    return (
        f"named_struct('field', {literal(field)}, 'fix_code', {literal(code)}, "
        f"'old_value', cast({old} as string), 'new_value', cast({new} as string))"
    )


def fixes_when_sql(*pairs: tuple[str, str]) -> str:
    """An array holding each fix whose condition is true, in the given order."""
    if not pairs:
        return EMPTY_FIXES
    items = ", ".join(f"CASE WHEN {cond} THEN {value} END" for cond, value in pairs)
    return f"array_compact(array({items}))"


def concat_fixes_sql(*arrays: str) -> str:
    return "concat(" + ", ".join(f"coalesce({a}, {EMPTY_FIXES})" for a in arrays) + ")"


def collapse_whitespace_sql(x: str) -> str:
    """Replace every run of white space by one space and trim the ends."""
    return f"trim(regexp_replace({x}, {raw_literal(WHITESPACE + '+')}, ' '))"


def trim_whitespace_sql(x: str) -> str:
    """Trim white space (the full class, not only spaces) from both ends."""
    return f"regexp_replace({x}, {raw_literal('^' + WHITESPACE + '+|' + WHITESPACE + '+' + chr(92) + 'z')}, '')"


def non_whitespace_length_sql(x: str) -> str:
    return f"(length({x}) - regexp_count({x}, {raw_literal(WHITESPACE)}))"


def cyrillic_count_sql(x: str) -> str:
    return f"regexp_count({x}, {raw_literal(rules.CYRILLIC_LETTERS_CLASS)})"


def mojibake_candidate_sql(x: str, markers: str = rules.MOJIBAKE_MARKERS) -> str:
    """The CP1251-to-UTF-8 reading of a value, or NULL when it cannot apply.

    Only values holding a marker character, made only of characters that
    exist in CP1251, and whose CP1251 bytes are valid UTF-8 get a candidate.
    The byte conversion sits behind the character test, so text with
    characters outside CP1251 never reaches it.
    """
    cp_chars, latin = cp1251_high_table()
    not_cp1251 = class_within("\\x{80}-\\x{40F}\\x{450}-\\x{10FFFF}", "^" + regex_class_escape(cp_chars))
    has_marker = "[" + regex_class_escape(markers) + "]"
    if not re.search("[\\x00-\\x7Fа-я]", markers):
        has_marker = class_within("\\x{80}-\\x{42F}\\x{450}-\\x{10FFFF}", regex_class_escape(markers))
    decoded = (
        f"try_validate_utf8(cast(encode(translate({x}, {raw_literal(cp_chars)}, "
        f"{raw_literal(latin)}), 'ISO-8859-1') as string))"
    )
    return (
        f"CASE WHEN {x} RLIKE {raw_literal(has_marker)} AND NOT {x} RLIKE {raw_literal(not_cp1251)} "
        f"THEN {decoded} END"
    )


def mojibake_accepted_sql(x: str, candidate: str) -> str:
    """The candidate when it strictly raises the share of Cyrillic letters, else the value.

    The share is counted among non-white-space characters and compared
    without division; a marker is never white space, so the original has at
    least one such character whenever a candidate exists.
    """
    old_cyr = f"cast({cyrillic_count_sql(x)} as bigint)"
    old_len = f"cast({non_whitespace_length_sql(x)} as bigint)"
    new_cyr = f"cast({cyrillic_count_sql(candidate)} as bigint)"
    new_len = f"cast({non_whitespace_length_sql(candidate)} as bigint)"
    rises = f"({new_len} > 0 AND {new_cyr} * {old_len} > {old_cyr} * {new_len})"
    return f"CASE WHEN {candidate} IS NOT NULL AND {rises} THEN {candidate} ELSE {x} END"


# ---------------------------------------------------------------- column forms


def fix(field: str, code: str, old: Column, new: Column) -> Column:
    """One fix record as a column (for fixes built outside the cleaning pass)."""
    return F.struct(
        F.lit(field).alias("field"),
        F.lit(code).alias("fix_code"),
        old.cast("string").alias("old_value"),
        new.cast("string").alias("new_value"),
    )


def trim_whitespace(c: Column) -> Column:
    """Trim white space (the full class, not only spaces) from both ends."""
    return F.regexp_replace(c, "^" + WHITESPACE + "+|" + WHITESPACE + "+\\z", "")


def repair_mojibake(column: str, markers: str = rules.MOJIBAKE_MARKERS) -> Column:
    """Undo UTF-8 text that was decoded as CP1251 in one column, when that clearly helps.

    The value is replaced only when it holds a marker character, every
    character exists in CP1251, those bytes are valid UTF-8, and the share of
    Cyrillic letters among non-white-space characters strictly rises. For
    tables, prefer :func:`clean_text_fields`, which decodes each value once.
    """
    return F.expr(mojibake_accepted_sql(column, mojibake_candidate_sql(column, markers)))


def with_sql(df, exprs: dict[str, str]):
    """Add or replace columns given as SQL expression text, in one projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def clean_text_fields(df, sources: dict[str, str], prefix: str = ""):
    """Clean several text fields at once: encoding, then white space, then empty to NULL.

    ``sources`` maps each field name to its input column. Adds
    ``{prefix}{field}`` and ``{prefix}{field}_fixes`` per field. Each stage
    (candidate decoding, repair, white space) is one projection over all
    fields, so intermediate values are computed once. A NULL input stays NULL
    with no fix; an input that was already '' becomes NULL with no fix.
    """
    fields = list(sources)
    df = with_sql(df, {f"__{f}_c": mojibake_candidate_sql(f"`{sources[f]}`") for f in fields})
    df = with_sql(
        df, {f"__{f}_m": mojibake_accepted_sql(f"`{sources[f]}`", f"__{f}_c") for f in fields}
    )
    df = with_sql(df, {f"__{f}_w": collapse_whitespace_sql(f"__{f}_m") for f in fields})
    out = {}
    for f in fields:
        src, m, w = f"`{sources[f]}`", f"__{f}_m", f"__{f}_w"
        out[prefix + f] = f"CASE WHEN {w} != '' THEN {w} END"
        out[prefix + f + "_fixes"] = fixes_when_sql(
            (f"{src} IS NOT NULL AND {m} != {src}", fix_sql(f, rules.MOJIBAKE_FIXED, src, m)),
            (f"{src} IS NOT NULL AND {w} != {m}", fix_sql(f, rules.WHITESPACE_TRIMMED, m, w)),
        )
    df = with_sql(df, out)
    return df.drop(*[f"__{f}_{k}" for f in fields for k in ("c", "m", "w")])
