"""Counting rows that break a key."""

import pytest

from starmart.operators import checks


@pytest.mark.parametrize("rows, broken", [
    ([("a", 1, 5), ("a", 2, 5), ("a", 1, 6), ("b", 1, 5)], 0),
    ([("a", 1, 5), ("a", 65, 5)], 0),  # 1 and 65 share a bit
    ([("a", 1, 5), ("a", 1, 5), ("a", 65, 5), ("b", 1, 5)], 2),
    ([("a", None, 5), ("a", None, 5), (None, 1, 5), (None, 1, 5)], 0),
    ([], 0),
])
def test_a_key_column_of_few_values_changes_no_count(spark, rows, broken):
    df = spark.createDataFrame(rows, "report string, kind bigint, at int")
    for few in (None, "kind"):
        found = checks.unique("k", df, ["report", "kind", "at"], few).counts.collect()
        assert [tuple(r) for r in found] == [(len(rows), broken)]
