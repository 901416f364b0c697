"""Table-driven checks of every field rule, values and fixes together."""

from __future__ import annotations

from decimal import Decimal

import pytest

from registrar.operators.cleaning import clean_records, for_load
from tests.helpers import aliases, fixes_of, raw_records


def clean_one(spark, **fields):
    return clean_records(raw_records(spark, [fields]), aliases(spark)).collect()[0]


def clean_many(spark, field, values):
    rows = [{field: v, "row_number": i + 1} for i, v in enumerate(values)]
    out = clean_records(raw_records(spark, rows), aliases(spark)).orderBy("row_number").collect()
    return out


# Made up for these tests: Cyrillic text, which the test garbles by reading its UTF-8 as CP1251.
MOJIBAKE = [(good.encode().decode("cp1251"), good) for good in ("Тверь", "АО «Синий Кит»")]
CLEAN_TEXT = [
    "Усть-Лабинск", "ИП Кротова Л. Д.", "Tver", "Рж", "Добрый день", "Crème", "Уфа 102",
    "пр. Победы, к. 7", "ПАО «Лютик»", "С", "Р", "Г",
]


@pytest.mark.parametrize("bad,good", MOJIBAKE)
def test_mojibake_repaired(spark, bad, good):
    row = clean_one(spark, name=bad)
    assert row["name"] == good
    assert fixes_of(row, "name") == [("name", "MOJIBAKE_FIXED", bad, good)]


def test_clean_text_unchanged(spark):
    out = clean_many(spark, "name", CLEAN_TEXT)
    assert [r["name"] for r in out] == CLEAN_TEXT
    assert all(fixes_of(r) == [] for r in out)


def test_mojibake_with_emoji_is_left_alone(spark):
    value = "РњРѕСЃРєРІР° 😀"
    row = clean_one(spark, name=value)
    assert row["name"] == value and fixes_of(row) == []


def test_whitespace(spark):
    out = clean_many(spark, "name", ["  a   b  ", "   ", None, "", "a\tb", "a b", "x\n"])
    assert [r["name"] for r in out] == ["a b", None, None, None, "a b", "a b", "x"]
    assert fixes_of(out[1]) == [("name", "WHITESPACE_TRIMMED", "   ", "")]
    assert fixes_of(out[2]) == [] and fixes_of(out[3]) == []
    assert fixes_of(out[4]) == [("name", "WHITESPACE_TRIMMED", "a\tb", "a b")]


def test_city_rules(spark):
    values = ["москва", "  МОСКВА ", "Moscow", "РњРѕСЃРєРІР°", "Санкат-Петербург",
              "ул. Тверская, д. 1", "Дудинка", "N/A", "москва ", "Пр. Мира 5", "офис 12",
              "Елкино-Северное"]
    out = clean_many(spark, "city", values)
    assert [r["city"] for r in out] == [
        "Москва", "Москва", "Москва", "Москва", "Санкт-Петербург", None, "Дудинка", "N/A",
        "Москва", None, None, "Ёлкино-Северное",
    ]
    assert [f[1] for f in fixes_of(out[8], "city")] == ["WHITESPACE_TRIMMED", "CITY_CANONICALIZED"]
    assert fixes_of(out[5], "city") == []
    assert fixes_of(out[6], "city") == []


RATINGS = [
    ("4.5", Decimal("4.5"), None, []),
    ("5", Decimal("5.0"), None, []),
    ("0", Decimal("0.0"), None, []),
    ("4,5", Decimal("4.5"), None, [("rating", "DECIMAL_COMMA_FIXED", "4,5", "4.5")]),
    ("N/A", None, None, [("rating", "PLACEHOLDER_TO_NULL", "N/A", None)]),
    ("", None, None, []),
    ("нет данных", None, None, [("rating", "PLACEHOLDER_TO_NULL", "нет данных", None)]),
    ("-", None, None, [("rating", "PLACEHOLDER_TO_NULL", "-", None)]),
    ("7.2", None, "BAD_RATING", []),
    ("-3", None, "BAD_RATING", []),
    ("превосходно", None, "BAD_RATING", []),
    ("4.55", Decimal("4.6"), None, []),
    ("5.04", None, "BAD_RATING", []),
    ("4,5,6", None, "BAD_RATING", [("rating", "DECIMAL_COMMA_FIXED", "4,5,6", "4.5,6")]),
    ("4d", None, "BAD_RATING", []),
    ("0x3", None, "BAD_RATING", []),
    ("Infinity", None, "BAD_RATING", []),
    (" 4.2 ", Decimal("4.2"), None, []),
    (None, None, None, []),
]


def test_ratings(spark):
    out = clean_many(spark, "rating", [r[0] for r in RATINGS])
    for row, (raw, value, error, fixes) in zip(out, RATINGS):
        assert (row["rating"], row["rating_error"], fixes_of(row, "rating")) == (value, error, fixes), raw


REVIEWS = [
    ("42", 42, None), ("", 0, None), (None, 0, None), ("45.5", None, "BAD_REVIEWS_COUNT"),
    ("-10", None, "BAD_REVIEWS_COUNT"), ("целая куча", None, "BAD_REVIEWS_COUNT"), ("007", 7, None),
    ("-0", 0, None), ("+5", None, "BAD_REVIEWS_COUNT"), ("5.0", None, "BAD_REVIEWS_COUNT"),
    ("N/A", None, "BAD_REVIEWS_COUNT"), ("99999999999", None, "BAD_REVIEWS_COUNT"), (" 3 ", 3, None),
]


def test_review_counts(spark):
    out = clean_many(spark, "reviews_count", [r[0] for r in REVIEWS])
    got = [(r["reviews_count"], r["reviews_error"]) for r in out]
    assert got == [(v, e) for _, v, e in REVIEWS]
    assert all(fixes_of(r) == [] for r in out)


def test_sites(spark):
    values = ["htp://a.ru", "https://", "нет сайта", "", "https://example.com/x",
              "htps://a.ru", "example.ru", "htp://", "https://пример.рф", "HTTPS://WWW.A.RU/"]
    out = clean_many(spark, "site", values)
    assert [r["site"] for r in out] == [
        "http://a.ru", None, None, None, "https://example.com/x", "https://a.ru", None, None,
        None, "HTTPS://WWW.A.RU/",
    ]
    assert fixes_of(out[0], "site") == [("site", "SITE_SCHEME_FIXED", "htp://a.ru", "http://a.ru")]
    assert out[1]["site_warning"] == "INVALID_SITE"
    assert fixes_of(out[2], "site") == [("site", "PLACEHOLDER_TO_NULL", "нет сайта", None)]
    assert out[2]["site_warning"] is None
    assert fixes_of(out[3], "site") == []
    assert fixes_of(out[7], "site") == [
        ("site", "SITE_SCHEME_FIXED", "htp://", "http://"),
        ("site", "PLACEHOLDER_TO_NULL", "http://", None),
    ]
    assert out[7]["site_warning"] == "INVALID_SITE"


def test_phones(spark):
    values = ["+7 (900) 371-06-52", "8 (911) xyz-70-19", "+7", "8 (911) 730-28-4А", "нет", None,
              "8 (911) 730 28 46", "+7 (900) 371-06-5ё"]
    out = clean_many(spark, "phone", values)
    assert [(r["phone"], r["phone_norm"], r["phone_warning"]) for r in out] == [
        ("+7 (900) 371-06-52", "79003710652", None),
        ("8 (911) xyz-70-19", "89117019", "PHONE_DIGITS"),
        ("+7", "7", "PHONE_DIGITS"),
        ("8 (911) 730-28-4А", "8911730284", "PHONE_DIGITS"),
        (None, None, None),
        (None, None, None),
        ("8 (911) 730 28 46", "89117302846", None),
        ("+7 (900) 371-06-5ё", "7900371065", "PHONE_DIGITS"),
    ]
    eleven_and_letter = clean_one(spark, phone="+7 (900) 371-06-52 доб")
    assert eleven_and_letter["phone_warning"] == "PHONE_LETTERS"


def test_match_key(spark):
    rows = [
        {"name": "ООО «Заря»", "city": "Москва", "address": "ул. Ленина, д. 1"},
        {"name": "ООО Заря", "city": "москва", "address": "ул Ленина д 1"},
        {"name": "ООО «Заря»", "city": "Тула", "address": "ул. Ленина, д. 1"},
        {"name": None, "city": "Москва", "address": "x"},
        {"name": "ООО Ёлка", "city": None, "address": "a"},
        {"name": "АО «Елка»", "city": None, "address": "a"},
        {"name": "«»", "city": "Москва", "address": "a"},
        {"name": "ООО", "city": "Москва", "address": "a"},
    ]
    out = clean_records(raw_records(spark, [dict(r, row_number=i) for i, r in enumerate(rows)]),
                        aliases(spark)).orderBy("row_number").collect()
    keys = [r["dedup_key"] for r in out]
    assert keys[0] == keys[1] == "заря|москва|улленинад1"
    assert keys[2] != keys[0]
    assert keys[3] is None and keys[6] is None
    assert keys[4] == keys[5] == "елка||a"
    assert keys[7] == "ооо|москва|a"


def test_fix_chain_order(spark):
    row = clean_one(spark, id=" c_0000000001", name="ИП  Иванов", city="москва ", category="Кафе ",
                    address="ул.  Мира", rating="4,5", site="htp://a.ru", phone="нет")
    fields = [f[0] for f in fixes_of(row)]
    assert fields == ["id", "name", "city", "city", "category", "address", "rating", "site", "phone"]


def test_loads_carry_only_the_raw_values_that_reject_reasons_name(spark):
    cleaned = clean_records(raw_records(spark, [{"name": " A ", "city": "мск"}]), aliases(spark))
    kept = for_load(cleaned)
    assert [c for c in kept.columns if c.startswith(("raw_", "text_"))] == ["raw_city", "raw_rating", "raw_reviews_count"]
    assert kept.first().name == "A"
