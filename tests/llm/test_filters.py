"""Benchmark overlaps, surrogates, toxicity, language, and the whole pipeline."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from registrar.llm import contamination, language, surrogates, toxicity
from registrar.llm.near_duplicates import drop_near_duplicates

WORD = re.compile(r"[^\W_]+")
# Clashing names and rows without ids or texts, made up for the test.
ODD = "doc_id long, text string, key string, kind int, at int, row_key long, lang string, seed string"


def odd_documents(spark):
    rows = [(1, "same text here for all", "k", 1, 2, 3, "en", "s")] * 2
    rows += [(2, None, "k", 1, 2, 3, None, "s"), (None, "", None, None, None, None, None, None), (3, "long " * 99_999, "k", 1, 2, 3, "en", "s")]
    return spark.createDataFrame(rows, ODD)


def overlaps(doc, item):
    """Whether a window of 16 words (or the whole item) is equal in 80% of its places, at any shift.

    Items of fewer than eight words must be equal throughout.
    """
    size = min(16, len(item))
    needed = 100 if size < 8 else 80
    for shift in range(-len(item), len(doc)):
        equal = [0 <= k + shift < len(doc) and doc[k + shift] == w for k, w in enumerate(item)]
        if any(sum(equal[a : a + size]) * 100 >= needed * size for a in range(len(item) - size + 1)):
            return True
    return False


def test_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    sizes = (*range(1, 17), 30, 45)
    items = [[f"b{k}x{rng.randrange(40)}" for _ in range(n)] for k, n in enumerate(sizes)]
    docs = []
    for k in range(540):
        part = list(items[k % len(items)])
        if k % 4 == 0:
            part = part[rng.randrange(3) : max(1, len(part) - rng.randrange(12))]
        for at in rng.sample(range(len(part)), min(len(part), rng.choice((0, 1, len(part) // 5, len(part) // 5, len(part) // 4)))):
            part[at] = "other"
        docs.append([*["filler"] * rng.randrange(9), *part, *["more"] * rng.randrange(4)])
    table = spark.createDataFrame([(k, ", ".join(d).title()) for k, d in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(98, None), (99, " ?! ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_overlaps(table, bench).collect()}
    true = {(k, i) for k, d in enumerate(docs) for i, item in enumerate(items) if overlaps(d, item)}
    assert found == true
    assert {i for _, i in true} == set(range(len(items)))
    assert contamination.find_overlaps(table, bench.filter("item_id > 90")).isEmpty()


def test_stored_passages_are_found(spark, sf001):
    docs, bench = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    items = [" ".join(WORD.findall(r.text.lower())) for r in bench.collect()]
    holds = {r.doc_id for r in docs.collect() if r.text and any(i in " ".join(WORD.findall(r.text.lower())) for i in items)}
    assert {r.doc_id for r in contamination.find_overlaps(docs, bench).collect()} == holds
    assert contamination.drop_contaminated(docs, bench).count() == docs.count() - len(holds)


def test_surrogates_are_consistent_distinct_and_formatted(spark):
    # Invented people, numbers and addresses.
    rows = [f"Mr. John Smith{k % 7} wrote: mail a.b{k}@host.example, +1 (988) 555-{k:04}, 10.0.{k}.7!" for k in range(200)]
    rows += ["Mrs Mary Smithy, 4539 1488 0343 6467", "4539148803436467", "nothing 12 here", "", None]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [r.text for r in sorted(surrogates.replace_personal_data(table, "secret").collect())]
    assert found[-3:] == rows[-3:] and found[-4] == re.sub(" ", "", found[-5].split(", ")[1])
    for pattern in (r"\S+@host\.example", r"\+1 \(\d{3}\) \d{3}-\d{4}", r"\d+\.\d+\.\d+\.\d+"):
        old, new = (re.findall(pattern, " ".join(t for t in texts if t)) for texts in (rows, found))
        assert len(old) == len(new) == len(set(new)) == 200 and not set(old) & set(new)
    digits = [int(c) for c in found[-4]]
    assert sum(d if k % 2 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    again = surrogates.replace_personal_data(table, "secret").collect()
    assert sorted(map(str, again)) == sorted(map(str, surrogates.replace_personal_data(table.repartition(3), "secret").collect()))


def surrogates_of(spark, names):
    entities = spark.createDataFrame([("name", name) for name in names], "kind string, canonical string")
    return {r.canonical: r.surrogate for r in surrogates.assign_surrogates(entities, "secret").collect()}


def test_families_stay_together(spark, monkeypatch):
    # Invented people.
    smiths = [f"Mr. {c}{d} Smith" for c in "BCDFG" for d in ("al", "en", "ir", "or")] + ["Mr. Smith", "Mrs. Smith"]
    others = [f"Mr. Jo Mc{c}{d}" for c in "BCDFGHKL" for d in ("ab", "ed", "ig", "ol", "up")]
    found = surrogates_of(spark, smiths + others)
    families = {found[name].split(" ")[-1] for name in smiths}
    assert len(families) == 1 and found["Mr. Smith"] == f"Mr. {families.pop()}"
    assert len(set(found.values())) == len(found)
    assert len({found[name].split(" ")[-1] for name in others}) == len(others)
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", "ba be")  # names run out at once and must grow
    found = surrogates_of(spark, smiths + others)
    assert len(set(found.values())) == len(smiths + others)


def test_letters_only_access_key_is_replaced(spark):
    text = "key AKIA" + "ABCDEFGHIJKLMNOP"  # made up
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = surrogates.replace_personal_data(table, "secret").first().text
    assert "ABCDEF" not in found and len(found) == len(text)


# Invented numbers and names.
PHONES = ["+49 30 1234567", "+33 6 12 34 56 78", "+34 612 345 678", "+1 (017) 555-7713", "0049 171 1234567", "06 12 34 56 78", "030 1234567",
          "0171/1234567", "612 345 678", "91 234 56 78", "+7 (912) 345-67-89", "8 (912) 345-67-89", "+44 20 7946 0958", "(030) 123 45 67"]
NAMES = ["Señora María García López", "Mr. McDonald", "Mrs. O'Brien", "Dr. Jean-Luc Picard", "Frau Prof. Dr. Ute von der Heide", "Mr. J. R. R. Tolkin",
         "M. Dupont", "Г-жа Наталья Петрова", "Prof. Smith", "señora Ruiz"]
OTHER = ["01.02.2024 12:30", "2024-01-15 10:30:00", "750 000 000", "12 612 345 678", "3.0612345678", "1,234,567,890", "Ms means milliseconds", "10 000 000"]


def test_personal_data_of_many_countries_is_replaced(spark):
    rows = [f"x {e}, y" for e in PHONES + NAMES + OTHER] + ["Mr. Smith's car"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [r.text for r in sorted(surrogates.replace_personal_data(table, "secret").collect())]
    for old, new in zip(PHONES, found, strict=False):
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"x {old}, y") and new != f"x {old}, y"
    for old, new in zip(NAMES, found[len(PHONES) :], strict=False):
        words = re.findall(r"[^\W\d_]{3,}", old)[-1 if old.count(" ") < 2 else -2 :]
        assert new.startswith("x ") and new.endswith(", y") and not any(w in new for w in words), (old, new)
    assert found[-len(OTHER) - 1 : -1] == rows[-len(OTHER) - 1 : -1]
    assert re.fullmatch(r"Mr\. [A-Z][a-z]+'s car", found[-1]) and "Smith" not in found[-1]


def test_ordinal_model_orders_grades():
    rng = np.random.default_rng(2)
    x = (rng.random((600, 5)) < 0.3).astype(float)
    grades = np.clip(x[:, :3].sum(axis=1).astype(int), 0, 3)
    weights, thresholds = toxicity.fit_ordinal(x, grades)
    assert (np.diff(thresholds) > 0).all() and weights[:3].min() > 2 and abs(weights[3:]).max() < 0.7


def test_toxic_decision_does_not_depend_on_the_sample_size(spark, monkeypatch):
    # Made-up texts: "weak" stands in 40% of the toxic ones and 10% of the others, "strong" in toxic ones only.
    rows = [(k, f"text{k} " + ("weak" if k % 5 < 2 else "strong"), 1) for k in range(500)]
    rows += [(k, f"text{k} " + ("weak" if k % 10 == 0 else "plain"), 0) for k in range(500, 5500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1, "weak"), (2, "strong"), (3, "plain")], "doc_id long, text string")
    for size in (10_000, 500):
        monkeypatch.setattr(toxicity, "SAMPLE", size)
        found = toxicity.score(new, toxicity.fit(docs, docs.drop("text"))).collect()
        assert [r.toxic for r in sorted(found)] == [False, True, False]
        assert abs(min(found).toxic_probability - 200 / 700) < 0.1


def test_toxic_documents_are_found(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    learn = F.pmod(F.xxhash64("doc_id"), F.lit(4)) != 0
    scored = toxicity.score(docs, toxicity.fit(docs.filter(learn), labels))
    held = scored.join(labels.filter(~learn).select("doc_id", F.col("toxic").alias("label")), "doc_id").collect()
    toxic = [r.toxic for r in held if r.label == 1]
    clean = [r.toxic for r in held if r.label == 0]
    assert sum(toxic) > 0.75 * len(toxic) and sum(clean) < 0.03 * len(clean)


def test_languages_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    learn = F.col("doc_id") % 4 != 0
    found = language.predict(docs, language.fit(docs, learn)).join(docs.select("doc_id", "lang"), "doc_id")
    held = found.filter(~learn & F.col("lang").isNotNull()).collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    odd = language.predict(odd_documents(spark), language.fit(docs, learn)).collect()
    assert [r.lang_pred for r in odd].count("und") == 2


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_filters_keep_columns_of_odd_tables(spark, sf001, rows):
    docs = odd_documents(spark) if rows == "odd" else spark.createDataFrame([], ODD)
    bench, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("benchmark", "labels"))
    results = {
        "surrogates": (surrogates.replace_personal_data(docs, "s"), 5),
        "contamination": (contamination.drop_contaminated(docs, bench), 5),
        "toxicity": (toxicity.drop_toxic(docs, toxicity.fit(docs, labels)), 5),
        "copies": (drop_near_duplicates(docs), 4),
    }
    for name, (found, n) in results.items():
        assert found.columns == docs.columns and found.count() == (n if rows == "odd" else 0), name


def test_pipeline_packs_what_the_filters_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert 0.5 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
