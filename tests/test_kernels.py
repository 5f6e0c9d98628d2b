"""Properties of the routines that run inside tasks, on generated shapes."""

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gableworks.kernels import sweep
from gableworks.kernels.rings import ring_edges
from gableworks.kernels.triangles import triangulate
from tests.naive import geometry as g
from tests.shapes import box

given_rng = given(st.integers(0, 2**32).map(np.random.default_rng))
deterministic_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def star_polygon_with_holes(random):
    count = int(random.integers(6, 16))
    spokes = zip(
        random.uniform(9000, 20000, count), np.arange(count) * math.tau / count
    )
    outline = [
        (round(radius * math.cos(angle)), round(radius * math.sin(angle)))
        for radius, angle in spokes
    ]
    holes = [
        box(x, y, x + 2000, y + 2000)[::-1]
        for x in (-4000, 1000)
        for y in (-4000, 1000)
    ]
    return [outline, *(hole for hole in holes if random.random() < 0.5)]


@deterministic_settings
@given_rng
def test_triangles_cover_a_tilted_face_exactly_once(random):
    rings = star_polygon_with_holes(random)
    vertices = np.array([(x, y, x - 2 * y) for ring in rings for x, y in ring])
    ring_of = np.repeat(np.arange(len(rings)), list(map(len, rings)))
    triangles, _ = triangulate(vertices, ring_of, np.zeros(len(rings), int))
    assert len(triangles) == len(vertices) + 2 * len(rings) - 4
    assert all(g.orientation(*corners) >= 0 for corners in triangles.tolist())
    x, y = random.integers(-20000, 20000, (2, 500))
    assert np.array_equal(
        sum(g.inside([corners], x, y) for corners in triangles.tolist()),
        g.inside(rings, x, y),
    )


def test_the_sweep_agrees_with_all_pairs_where_edges_touch_and_overlap():
    random, verdicts = np.random.default_rng(0), set()
    for _ in range(4000):
        edges = [
            (tuple(p), tuple(q))
            for p, q in random.integers(0, 5, (random.integers(2, 7), 2, 2)).tolist()
        ]
        expected = any(
            g.orientation(a, b, c) * g.orientation(a, b, d) < 0
            and g.orientation(c, d, a) * g.orientation(c, d, b) < 0
            for (a, b), (c, d) in combinations(edges, 2)
        )
        assert sweep.any_crossing(edges) == expected, edges
        verdicts.add(expected)
    assert verdicts == {False, True}


def test_a_star_of_long_edges_takes_few_comparisons(monkeypatch):
    spokes = np.resize([20_000, 900_000], 8000) * np.exp(
        1j * np.arange(8000) * math.tau / 8000
    )
    star = [(round(tip.real), round(tip.imag)) for tip in spokes]
    turn = sweep._turn
    calls = []
    monkeypatch.setattr(
        sweep, "_turn", lambda *corners: calls.append(1) or turn(*corners)
    )
    assert not sweep.any_crossing(ring_edges([star])) and len(calls) < 30 * 8000
    star[5001], star[5003] = star[5003], star[5001]
    assert sweep.any_crossing(ring_edges([star]))


def make_overlapping_parts(random, count, turn, grain):
    """The edges of unequal rectangles that overlap, half of them along one wall, with their parts and heights."""
    west, south, east, north = (
        random.integers(1, 10_000 // grain, (4, count)) * grain * [[-1], [-1], [1], [1]]
    )
    south[::2] = 0
    corners = np.column_stack(
        [west + 1j * south, east + 1j * south, east + 1j * north, west + 1j * north]
    )
    corners = np.round(corners * np.exp(1j * turn)) + (350e6 + 6380e6j)
    part = np.repeat(np.arange(count), 4)
    ends = np.dstack([corners, np.roll(corners, -1, axis=1)]).reshape(-1, 2)
    return ends, part, random.uniform(0, 30_000, count)[part]
