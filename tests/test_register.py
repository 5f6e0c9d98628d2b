"""Test the building register jobs against brute-force reference implementations."""

import math

import numpy as np
import pytest

from gableworks.functions.basics import vertex_bounds
from gableworks.operators import neighbours
from gableworks.operators.frames import derive
from tests.shapes import box


def get_blocks_and_pair_count(spark, monkeypatch, rings_by_id):
    """Return the block ID for each building and the number of candidate footprint pairs compared."""
    footprints = [(bid, [ring]) for bid, ring in rings_by_id.items()]
    buildings_df = spark.createDataFrame(
        footprints, "bid string, rings array<array<struct<x: long, y: long>>>"
    )
    buildings_df = derive(
        buildings_df,
        area="1D",
        tile_x="0",
        tile_y="0",
        **vertex_bounds("rings[0]", "xy"),
    )
    original_touching = neighbours._touching
    pair_counts = []

    def touching_spy(candidates, gap_mm):
        pair_counts.append(candidates.count())
        return original_touching(candidates, gap_mm)

    monkeypatch.setattr(neighbours, "_touching", touching_spy)
    return dict(
        neighbours.group_into_blocks(buildings_df).select("bid", "block_id").collect()
    ), sum(pair_counts)


def test_overlapping_footprints_form_one_block_without_all_pairs_comparison(
    spark, monkeypatch
):
    cluster = {
        f"pile {i:04}": box(i, -i, 12_000 + i, 9000 + i % 7) for i in range(3000)
    }
    others = {
        "attached": box(15_040, 0, 20_000, 5000),
        "detached": box(-5000, 0, -51, 5000),
        "sliver": [(7000, 7001), (7001, 7001), (7902, 7903)],
    }
    blocks, n_pairs = get_blocks_and_pair_count(spark, monkeypatch, cluster | others)
    assert blocks == dict.fromkeys(cluster | others, "attached") | {
        "detached": "detached"
    }
    assert n_pairs < 2 * len(cluster)


def test_touching_and_nearby_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    x_offsets = {"a": 0, "b": 10_040, "c": 20_100}
    footprints = {
        f"{name} {i:04}": box(x + i, -i, x + 10_000, 9000)
        for name, x in x_offsets.items()
        for i in range(3000)
    }
    rotated = {
        bid: [((4 * x - 3 * y) // 5, (3 * x + 4 * y) // 5) for x, y in ring]
        for bid, ring in footprints.items()
    }
    blocks, n_pairs = get_blocks_and_pair_count(spark, monkeypatch, rotated)
    assert blocks == {
        bid: "c 0000" if bid[0] == "c" else "a 0000" for bid in footprints
    } and n_pairs < len(footprints)
