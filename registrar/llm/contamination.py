"""Benchmark passages in training documents, found with spaced seeds and verified word by word.

A spaced seed is the hash of some words of a short window, at the positions
that a fixed mask names; the other positions may differ. A document and a
benchmark item that share a seed are laid over each other at that place, and
the overlap counts if most words around it are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.operators.joins import broadcast_if_small

# Positions of a window that each seed reads. Where 3 of 16 neighbouring words differ,
# one of these still reads equal words only.
MASKS = ((0, 1, 2, 4, 5, 6), (0, 2, 3, 4, 6, 7), (0, 1, 3, 4, 5, 7))
# The same for items of 10 to 15 words, of which a fifth may differ.
SHORT_MASK = (0, 2, 5)
SHORT_ITEMS = (10, 15)
# Items of fewer words count only word for word; their seed is the whole item.
WHOLE = 8
# An overlap is this many words, or the whole item if it has fewer.
OVERLAP = 16
# Words of an overlap that must be equal, in hundredths.
EQUAL = 80


def words(text: str) -> str:
    """Lower-case runs of letters and digits, as an SQL expression."""
    return rf"array_remove(split(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), '')"


def seeds(text: str, masks: list[tuple[int, ...]]) -> Column:
    """All seeds of a text as structs of position and hashes, null where a mask ends behind the text."""
    reads = ", ".join(
        f"if(i + {mask[-1]} < size(w), xxhash64('{mask}', {', '.join(f'get(w, i + {k})' for k in mask)}), null)"
        for mask in masks
    )
    each = f"transform(sequence(0, size(w) - 1), i -> struct(i AS at, array({reads}) AS seeds))"
    none = "array_repeat(struct(0 AS at, array(0L) AS seeds), 0)"
    # The inner array makes the words a lambda variable, so that they are split and
    # hashed once.
    hashed = f"transform({words(text)}, x -> xxhash64(x))"
    return F.expr(f"flatten(transform(array({hashed}), w -> if(size(w) > 0, {each}, {none})))")


def _seed_rows(rows: DataFrame, masks: list[tuple[int, ...]], *keep: str) -> DataFrame:
    found = rows.select(*keep, F.explode(seeds("text", masks)).alias("s"))
    return found.select(*keep, F.col("s.at").alias("at"), F.explode("s.seeds").alias("seed")).filter("seed is not null")


def _item_seeds(items: DataFrame) -> tuple[DataFrame, list[tuple[int, ...]]]:
    """Seeds of all items (``item_key, item_at, seed``), and the masks that they need.

    Which masks an item needs depends on its length, so a benchmark without
    short items costs no more seeds.
    """
    sized = items.select("item_key", "text", F.expr(f"size({words('text')})").alias("n"))
    groups = [(list(MASKS), F.col("n") >= WHOLE), ([SHORT_MASK], F.col("n").between(*SHORT_ITEMS))]
    groups += [([tuple(range(n))], F.col("n") == n) for n in range(1, WHOLE)]
    present = sized.agg(*[F.coalesce(F.bool_or(chosen), F.lit(False)) for _, chosen in groups]).first()
    groups = [group for group, used in zip(groups, present, strict=True) if used] or groups[:1]
    found = [_seed_rows(sized.filter(chosen), masks, "item_key") for masks, chosen in groups]
    return reduce(DataFrame.union, found).withColumnRenamed("at", "item_at"), [m for masks, _ in groups for m in masks]


def row_key() -> Column:
    """A key that only rows with equal id and text share."""
    return F.xxhash64("doc_id", "text")


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row_key, doc_id, item_id, equal_words, overlap_words`` of every contaminated pair.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``;
    other columns are ignored. A document holds an item if four fifths of an
    overlap's words are equal; items of fewer than eight words must be equal
    throughout. Null texts and items without words match nothing. Equal rows
    give one result.
    """
    texts = docs.select(F.col("doc_id"), F.col("text")).filter("text is not null")
    texts = texts.withColumn("row_key", row_key())
    items = benchmark.select(F.col("item_id"), F.col("text")).filter("text is not null").distinct()
    items = items.withColumn("item_key", F.xxhash64("item_id", "text"))
    item_seeds, masks = _item_seeds(items)
    hits = (
        _seed_rows(texts, masks, "row_key")
        .join(broadcast_if_small(item_seeds), "seed")
        .groupBy("row_key", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("found_at"))
    )
    item_words = items.select("item_key", "item_id", F.expr(words("text")).alias("b"))
    pairs = hits.join(broadcast_if_small(item_words), "item_key")
    pairs = texts.join(pairs.hint("merge"), "row_key")
    # Windows of the item that hold a found seed, each with the number of its words that are equal.
    size = f"least(size(b), {OVERLAP})"
    first = f"greatest(0, least(s, size(b) - {size}) - {OVERLAP - WHOLE})"
    starts = f"array_distinct(flatten(transform(found_at, s -> sequence({first}, least(s, size(b) - {size})))))"
    equal = f"size(filter(sequence(0, {size} - 1), k -> get(a, x + k + shift) = b[x + k]))"
    # As in the seeds, the text's words are a lambda variable.
    most = f"transform(array({words('text')}), a -> array_max(transform({starts}, x -> {equal})))[0]"
    best = pairs.withColumn("equal_words", F.expr(most))
    best = best.withColumn("overlap_words", F.expr(size))
    needed = F.when(F.col("overlap_words") < WHOLE, 100).otherwise(EQUAL)
    best = best.filter(F.col("equal_words") * 100 >= F.col("overlap_words") * needed)
    return best.groupBy("row_key", "doc_id", "item_id").agg(
        F.max("equal_words").alias("equal_words"), F.max("overlap_words").alias("overlap_words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose text holds no benchmark passage."""
    found = find_overlaps(docs, benchmark).select(F.col("row_key").alias("contaminated key")).distinct()
    key = row_key() == F.col("contaminated key")
    return docs.join(found.hint("merge"), key, "left_anti")
