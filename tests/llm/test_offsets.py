"""Tests for distributed prefix sums."""

from collections import Counter

from gableworks.llm.offsets import with_offset
from tests.llm.corpora import row_multiset


def test_hot_key_is_summed_across_partitions(spark):
    rows = [
        ("hot" if n % 4 else None if n % 8 else f"k{n % 3}", n, n % 7)
        for n in range(2000)
    ]
    totals, expected = Counter(), Counter()
    for key, n, weight in rows:
        expected[key, n, totals[key]] += 1
        totals[key] += weight
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(rows[::-1], "key string, n int, weight int")
    assert (
        row_multiset(with_offset(df, ["key"], ["n"], "weight"), "key", "n", "offset")
        == expected
    )
