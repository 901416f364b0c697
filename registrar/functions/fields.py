"""Expressions for the typed directory fields.

Placeholders, the city alias key, ratings, review counts, sites, phones, the
same-company match key and the id format, written as Spark SQL expression
text over column names (see :mod:`registrar.functions.text`), with column
forms for the few rules other jobs apply directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from registrar import rules
from registrar.functions.text import (
    WHITESPACE_SPAN,
    class_within,
    fix_sql,
    fixes_when_sql,
    literal,
    raw_literal,
    regex_class_escape,
    trim_whitespace,
    trim_whitespace_sql,
    with_sql,
)

# A plain decimal: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent. Hexadecimal, Infinity and NaN fail.
DECIMAL_TEXT = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
# An optional minus and ASCII digits.
INTEGER_TEXT = "^-?[0-9]+\\z"
# A web address: scheme, a host part without white space or slash, a dot and
# at least two ASCII letters. Nothing is required after it.
SITE_TEXT = "(?i)^https?://[^/" + rules.WHITESPACE_CLASS[1:-1] + "]+\\.[a-z]{2,}"
# A city value that is really a street address.
ADDRESS_LIKE_CITY = (
    "(?iu)^(ул\\.|пр\\.|пер\\.)|(д\\.|офис)" + rules.WHITESPACE_CLASS + "*[0-9]"
)
# A house number inside an address.
HOUSE_NUMBER = "(?iu)д\\." + rules.WHITESPACE_CLASS + "*[0-9]"
# Letters that make a phone suspicious; ё and Ё are deliberately absent.
PHONE_LETTER = "[A-Za-zА-Яа-я]"

# Exact decimal type used to test a rating's range before rounding.
RATING_EXACT = "decimal(38,30)"


# ---------------------------------------------------------------- SQL text builders


def is_placeholder_sql(x: str, tokens=rules.PLACEHOLDERS) -> str:
    """True when the value, trimmed and lower-cased, is a no-value token."""
    return f"lower({trim_whitespace_sql(x)}) IN ({', '.join(literal(t) for t in tokens)})"


def fold_city_key_sql(x: str) -> str:
    """The alias key of a city name: lower case, ё as е, no white space or dashes."""
    dropped = rules.WHITESPACE_CLASS[1:-1] + regex_class_escape(rules.CITY_KEY_DASHES)
    drop = class_within(WHITESPACE_SPAN + "\\-", dropped)
    return f"regexp_replace(replace(lower({x}), 'ё', 'е'), {raw_literal(drop)}, '')"


def looks_like_address_sql(x: str) -> str:
    return f"coalesce({x} RLIKE {raw_literal(ADDRESS_LIKE_CITY)}, false)"


def well_formed_id_sql(x: str) -> str:
    return f"coalesce({x} RLIKE {raw_literal(rules.ID_PATTERN)}, false)"


def scheme_repaired_sql(x: str) -> str:
    """Repair a leading htp:// and then a leading htps://, ignoring case."""
    step = f"regexp_replace({x}, r'(?i)^htp://', 'http://')"
    return f"regexp_replace({step}, r'(?i)^htps://', 'https://')"


def is_site_sql(x: str) -> str:
    return f"coalesce({x} RLIKE {raw_literal(SITE_TEXT)}, false)"


def phone_digits_sql(x: str) -> str:
    """ASCII digits of a phone, NULL when there are none."""
    return f"nullif(regexp_replace({x}, r'[^0-9]', ''), '')"


def phone_warning_sql(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN regexp_count({x}, r'[0-9]') != 11 THEN {literal(rules.PHONE_DIGITS)} "
        f"WHEN {x} RLIKE {raw_literal(PHONE_LETTER)} THEN {literal(rules.PHONE_LETTERS)} END"
    )


def review_count_sql(x: str) -> tuple[str, str]:
    """(value INT, error) SQL for a raw review count; no fix is ever made.

    Missing or empty means zero. Otherwise the trimmed text must be an optional
    minus and digits, not negative and within 32 bits. JSON numbers arrive as
    their shortest decimal text, so an integral number such as 5.0 reads as 5.
    """
    t = trim_whitespace_sql(x)
    as_int = f"CASE WHEN {t} RLIKE {raw_literal(INTEGER_TEXT)} THEN try_cast({t} as int) END"
    empty = f"({x} IS NULL OR {t} = '')"
    ok = f"({empty} OR coalesce({as_int} >= 0, false))"
    value = f"cast(CASE WHEN {empty} THEN 0 WHEN {ok} THEN {as_int} END as int)"
    error = f"CASE WHEN NOT {ok} THEN {literal(rules.BAD_REVIEWS_COUNT)} END"
    return value, error


def _fold_key_part_sql(x: str) -> str:
    return f"replace(lower({x}), 'ё', 'е')"


def _strip_key_part_sql(x: str) -> str:
    return f"regexp_replace({x}, r'[^a-zа-я0-9]', '')"


def match_key_name_sql(name: str, legal_forms=rules.LEGAL_FORMS) -> str:
    """The name part of the match key: folded, one legal form dropped, stripped."""
    forms = "^(" + "|".join(legal_forms) + ")" + rules.WHITESPACE_CLASS
    return _strip_key_part_sql(
        f"regexp_replace({_fold_key_part_sql(name)}, {raw_literal(forms)}, '')"
    )


def match_key_from_name_part_sql(name_part: str, city: str, address: str) -> str:
    """``name|city|address`` or NULL when the name part is NULL or empty."""
    c = _strip_key_part_sql(_fold_key_part_sql(f"coalesce({city}, '')"))
    a = _strip_key_part_sql(_fold_key_part_sql(f"coalesce({address}, '')"))
    return f"CASE WHEN {name_part} != '' THEN concat({name_part}, '|', {c}, '|', {a}) END"


def match_key_sql(name: str, city: str, address: str) -> str:
    """The same-company key ``name|city|address`` or NULL without a usable name.

    Each part is lower-cased with ё as е; the name loses one leading legal
    form followed by white space; then everything outside a-z, а-я and 0-9 is
    removed. A NULL city or address counts as empty.
    """
    return match_key_from_name_part_sql(match_key_name_sql(name), city, address)


def parse_rating_columns(df, raw_col: str, prefix: str = "rating"):
    """Add ``{prefix}``, ``{prefix}_error`` and ``{prefix}_fixes`` from a raw rating column.

    The text is trimmed without a fix. A placeholder becomes NULL with a fix
    unless it was empty. The first comma becomes a dot. The text must be a
    plain decimal between 0 and 5 inclusive, tested before rounding; the value
    is then rounded half away from zero to one decimal. Intermediate values
    are staged as columns so each is computed once.
    """
    raw = f"`{raw_col}`"
    df = with_sql(df, {"__rt": trim_whitespace_sql(raw)})
    df = with_sql(
        df,
        {
            "__rph": f"({raw} IS NOT NULL AND {is_placeholder_sql('__rt')})",
            "__rc": "regexp_replace(__rt, r'^([^,]*),', '$1.')",
        },
    )
    decimal = raw_literal(DECIMAL_TEXT)
    df = with_sql(
        df, {"__rp": f"CASE WHEN __rc RLIKE {decimal} THEN try_cast(__rc as {RATING_EXACT}) END"}
    )
    in_range = "coalesce(__rp BETWEEN 0 AND 5, false)"
    checked = f"({raw} IS NOT NULL AND NOT __rph)"
    bad = literal(rules.BAD_RATING)
    df = with_sql(
        df,
        {
            prefix: f"CASE WHEN {checked} AND {in_range} THEN cast(round(__rp, 1) as decimal(2,1)) END",
            prefix + "_error": f"CASE WHEN {checked} AND NOT {in_range} THEN {bad} END",
            prefix + "_fixes": fixes_when_sql(
                ("__rph AND __rt != ''", fix_sql("rating", rules.PLACEHOLDER_TO_NULL, "__rt", "NULL")),
                (f"{checked} AND __rc != __rt", fix_sql("rating", rules.DECIMAL_COMMA_FIXED, "__rt", "__rc")),
            ),
        },
    )
    return df.drop("__rt", "__rph", "__rc", "__rp")


# ---------------------------------------------------------------- column forms


def is_placeholder(c: Column, tokens=rules.PLACEHOLDERS) -> Column:
    """True when the value, trimmed and lower-cased, is a no-value token."""
    return F.lower(trim_whitespace(c)).isin(list(tokens))


def well_formed_id(c: Column) -> Column:
    return F.coalesce(c.rlike(rules.ID_PATTERN), F.lit(False))
