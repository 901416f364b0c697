"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label (all, if it has fewer), chosen by a hash of the key.

    ``stands_for`` says how many labelled rows each chosen one represents.
    Collects one count for each label. Rows with a null label are left out.
    """
    rows = rows.filter(F.col(label).isNotNull())
    share: Column = F.lit(0)
    stands_for: Column = F.lit(1.0)
    for value, n in rows.groupBy(label).count().toLocalIterator():
        own = F.col(label) == F.lit(value)
        share = F.when(own, F.lit(int(STEPS * per_label / n))).otherwise(share)
        stands_for = F.when(own, F.lit(max(1.0, n / per_label))).otherwise(stands_for)
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(STEPS)) < share
    return rows.filter(chosen).withColumn("stands_for", stands_for)
