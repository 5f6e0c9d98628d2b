"""Test multi-cell roof partitioning and the bucketed tables that avoid shuffling normal-sized roofs."""

import math

import numpy as np
import pandas as pd
import pytest
from gableworks.operators.frames import summarise
from gableworks.sources.workspace import bucketed, materialise
from tests.compare import assert_rows_equal, rows
from tests.naive import geometry as g
from tests.shapes import box

POSITION_COLUMNS = ["x_mm", "y_mm", "z_mm"]


def outlines(roof_partitions_df):
    """Return the height, area and vertex count of each roof part."""
    [roof] = rows(roof_partitions_df)
    assert roof["error"] is None and {part["part_no"] for part in roof["parts"]} == {0}
    polygons = [
        [[tuple(p.values()) for p in ring] for ring in part["rings"]]
        for part in roof["parts"]
    ]
    return [
        (-part["plane"]["d"], g.area(rings), sum(map(len, rings)))
        for part, rings in zip(roof["parts"], polygons)
    ]


def test_bucketed_tables_are_joined_and_grouped_without_a_shuffle(spark, capsys):
    with bucketed(3, "bid", "identificatie"):
        points_df = materialise(
            spark.range(99).selectExpr("string(id % 7) AS bid", "id % 2 AS plane_no"),
            "points",
        )
        lines_df = materialise(
            spark.range(7).selectExpr("string(id) AS identificatie", "1L AS plane_no"),
            "lines",
        )
    joined_df = points_df.join(
        lines_df.withColumnRenamed("identificatie", "bid").hint("merge"),
        ["bid", "plane_no"],
    )
    counts_df = summarise(joined_df, ["bid"], n="count(*)")
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out and not spark.catalog.listTables(
        pattern="scratch_*"
    )
    assert_rows_equal(counts_df, [(str(i), 7) for i in range(7)])
