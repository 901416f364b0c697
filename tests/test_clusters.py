"""Contact clusters and global numbering on small directories made up for these tests."""

from __future__ import annotations

import random

from registrar.operators import numbering
from registrar.operators.validation import stage

SCHEMA = "id string, site string, phone_norm string, dedup_key string"


def test_rows_are_numbered_across_partitions(spark):
    values = [(i * 7919) % 5000 for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    numbered = numbering.number_rows(df, ["v"], start=3, name="n")
    assert {(r.v, r.n) for r in numbered.collect()} == {(v, v + 3) for v in range(5000)}
    assert numbering.number_rows(df.filter("v < 0"), ["v"]).collect() == []
