"""Test the roof part and roof line jobs against brute-force reference implementations."""

import math
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest

from gableworks.plans import roofs as jobs
from gableworks.sources.editions import load_table
from tests.compare import assert_rows_equal, group_by, parse_wkt, rows, table
from tests.naive import geometry as g

MIN_ALIGNMENT_COSINE = math.cos(math.radians(10))


class Part(SimpleNamespace):
    def height(self, x_mm, y_mm):
        a, b, c, d = self.plane.values()
        return -(a * (x_mm / 1000) + b * (y_mm / 1000) + d) / c

    def judge(self):
        self.wing, self.rings = (self.identificatie, self.part_no), g.parse_valid_rings(
            self.geom
        )
        if not self.rings:
            return "bad_geometry"
        coeffs = list((self.plane or {"a": None}).values())
        if (
            None in coeffs
            or not np.isfinite(coeffs).all()
            or abs(coeffs[2]) <= 0.01 * math.hypot(*coeffs[:3])
        ):
            return "no_plane"
        self.unit = np.array(coeffs) / math.copysign(math.hypot(*coeffs[:3]), coeffs[2])
        self.heights = [self.height(*p) for ring in self.rings for p in ring]
        self.area, self.slope = g.area(self.rings), math.degrees(
            math.acos(self.unit[2])
        )
        x, y = np.reshape(g.bounds(sum(self.rings, []), 2), (2, 2)).mean(axis=0)
        self.anchor = np.array([x / 1000, y / 1000, self.height(x, y), 1])
        return (
            "ok"
            if math.isfinite(self.ground_z) and min(self.heights) > self.ground_z
            else "ground"
        )


@pytest.fixture(scope="module")
def parts(data_dir):
    parts_by_id = {row["roof_id"]: Part(**row) for row in table(data_dir, "roof_parts")}
    for part in parts_by_id.values():
        part.verdict = part.judge()
    return [parts_by_id[roof_id] for roof_id in sorted(parts_by_id)]


@pytest.fixture(scope="module")
def usable(parts):
    return [part for part in parts if part.verdict == "ok"]


@pytest.fixture(scope="module")
def wings(usable):
    return group_by(usable, lambda part: part.wing)


@pytest.fixture(scope="module")
def meetings(wings):
    pairs = (pair for members in wings.values() for pair in combinations(members, 2))
    return [
        (a, b, shared)
        for a, b in pairs
        if (shared := list(g.shared_segments(a.rings, b.rings)))
    ]


def assert_closed(faces, volume):
    assert g.errors([faces]) <= {"non_manifold"}
    assert g.volume([faces]) == pytest.approx(volume, rel=0.01)


def test_measures_roof_parts_and_quarantines_invalid_rows(
    spark, data_dir, parts, tmp_path
):
    def compute_metrics(part):
        aspect = (
            (math.degrees(math.atan2(*part.unit[:2])) + 360) % 360
            if part.slope > 5
            else None
        )
        return (
            part.area,
            part.area / part.unit[2],
            part.slope,
            aspect,
            min(part.heights),
            max(part.heights),
        )

    expected = [
        (
            p.roof_id,
            p.identificatie,
            p.verdict,
            *(compute_metrics(p) if p.verdict == "ok" else [None] * 6),
        )
        for p in parts
    ]
    assert_rows_equal(jobs.measure_roof_parts(spark, data_dir, str(tmp_path)), expected)
    quarantine_df = load_table(spark, f"{tmp_path}/quarantine/roof_parts")
    expected_quarantined = [row[:3] for row in expected if row[2] != "ok"]
    assert_rows_equal(
        quarantine_df.select("roof_id", "identificatie", "verdict"),
        expected_quarantined,
    )


def test_classifies_roof_types(spark, data_dir, parts):
    expected = []
    for bid, roof_parts in group_by(parts, lambda part: part.identificatie).items():
        slanted = [part.slope > 5 for part in roof_parts if part.verdict == "ok"]
        conditions = {
            "no_points": all(part.n_points <= 0 for part in roof_parts),
            "no_planes": not slanted,
            "slanted": any(slanted),
            "flat": len(slanted) == 1,
        }
        expected.append(
            (
                bid,
                next(filter(conditions.get, conditions), "multi_flat"),
                len(slanted),
                sum(slanted),
            )
        )
    assert_rows_equal(jobs.roof_type(spark, data_dir), expected)


def test_snaps_coplanar_parts(spark, data_dir, usable):
    expected = []
    for bid, roof_parts in group_by(usable, lambda part: part.identificatie).items():
        for part in roof_parts:
            candidates = (
                o
                for o in roof_parts
                if o.unit[:3] @ part.unit[:3] >= MIN_ALIGNMENT_COSINE
                and abs(o.unit @ part.anchor) <= 0.4
            )
            target = min(candidates, key=lambda other: (-other.n_points, other.roof_id))
            expected.append(
                (part.roof_id, bid, target.roof_id, target is not part, *target.unit)
            )
    assert_rows_equal(jobs.regularise_planes(spark, data_dir), expected)


def test_direction_snapping_rotates_planes_about_anchors_within_tolerance(
    spark, data_dir, usable
):
    actual = {
        row["roof_id"]: row
        for row in rows(jobs.regularise_plane_directions(spark, data_dir))
    }
    assert len(actual) == len(usable)
    for part in usable:
        plane = np.array([actual[part.roof_id][name] for name in "abcd"])
        assert abs(plane @ part.anchor) < 1e-5 and np.linalg.norm(
            plane[:3]
        ) == pytest.approx(1)
        assert (
            MIN_ALIGNMENT_COSINE - 1e-9
            <= plane[:3] @ part.unit[:3]
            == pytest.approx(math.cos(math.radians(actual[part.roof_id]["turned"])))
        )


def test_merges_collinear_segments(spark, data_dir):
    segments = []
    for row in {
        row["segment_id"]: row for row in table(data_dir, "roof_segments")
    }.values():
        coords = [row[name] for name in ("x1", "y1", "x2", "y2")]
        if None not in coords and np.isfinite(coords).all():
            ends = np.reshape([g.to_mm(coord) for coord in coords], (2, 2))
            if length := math.dist(*ends):
                segments.append(
                    SimpleNamespace(
                        **row,
                        ends=ends,
                        length=length,
                        unit=(ends[1] - ends[0]) / length,
                    )
                )

    def is_collinear(a, b):
        return (
            abs(a.unit @ b.unit) >= MIN_ALIGNMENT_COSINE
            and abs(g.orientation(*a.ends, b.ends.mean(axis=0))) <= 600 * a.length
        )

    expected = []
    for bid, lines in group_by(segments, lambda segment: segment.identificatie).items():
        pairs = combinations(range(len(lines)), 2)
        for component in g.connected_components(
            range(len(lines)),
            [
                (i, j)
                for i, j in pairs
                if is_collinear(lines[i], lines[j]) and is_collinear(lines[j], lines[i])
            ],
        ):
            members = [lines[idx] for idx in component]
            direction = min(members, key=lambda s: (-s.length, s.segment_id)).unit
            centre = np.average(
                [s.ends.mean(axis=0) for s in members],
                axis=0,
                weights=[s.length for s in members],
            )
            projections = (
                np.concatenate([s.ends for s in members]) - centre
            ) @ direction
            ends = (
                centre
                + np.outer(
                    [projections.min() - 3000, projections.max() + 3000], direction
                )
            ) / 1000
            n_image = sum(s.found_in == "image" for s in members)
            expected.append(
                (
                    min(s.segment_id for s in members),
                    bid,
                    len(members),
                    n_image,
                    *ends.ravel(),
                )
            )
    assert_rows_equal(jobs.regularise_lines(spark, data_dir), expected)


def test_classifies_edges_between_adjacent_parts(spark, data_dir, meetings):
    def classify_edge(a, b, shared):
        if any(
            abs(a.height(*end) - b.height(*end)) > 0.05
            for ends in shared
            for end in ends
        ):
            return "step"
        if a.unit[:3] @ b.unit[:3] >= MIN_ALIGNMENT_COSINE:
            return "coplanar"
        start, stop = max(shared, key=lambda ends: math.dist(*ends))
        midpoint, offset = (start + stop) / 2, (stop - start)[::-1] * (
            1,
            -1,
        ) / math.dist(start, stop) * 7
        offset = -offset if g.inside(a.rings, *(midpoint + offset)) else offset
        rise_a, rise_b = (
            part.height(*(midpoint + offset)) - part.height(*midpoint)
            for part in (a, b)
        )
        return "ridge" if rise_b < rise_a else "valley"

    expected = [
        (
            a.roof_id,
            b.roof_id,
            a.identificatie,
            sum(math.dist(*ends) for ends in shared) / 1000,
            classify_edge(a, b, shared),
        )
        for a, b, shared in meetings
    ]
    assert_rows_equal(jobs.roof_part_edges(spark, data_dir), expected, key=2)


def test_builds_lod13_levels_and_solids(
    spark, data_dir, usable, wings, meetings, tmp_path
):
    parts_by_id = {part.roof_id: part for part in usable}
    height_samples = {}
    for part in usable:
        sample_points = [
            (x * 500 + 250, y * 500 + 250) for x, y in g.cells(part.rings)
        ] or set(part.rings[0])
        height_samples[part.roof_id] = [part.height(*point) for point in sample_points]
    p70_heights = {
        roof_id: g.percentile(heights, 70)
        for roof_id, heights in height_samples.items()
    }
    merge_pairs = [
        (a.roof_id, b.roof_id)
        for a, b, _ in meetings
        if g.to_mm(abs(p70_heights[a.roof_id] - p70_heights[b.roof_id])) < 3000
    ]
    expected = []
    for level in g.connected_components(parts_by_id, merge_pairs):
        building_part_key, area = parts_by_id[level[0]].wing, sum(
            parts_by_id[roof_id].area for roof_id in level
        )
        roof_z = g.percentile(
            [height for roof_id in level for height in height_samples[roof_id]], 70
        )
        ground_z = min(part.ground_z for part in wings[building_part_key])
        expected.append(
            (
                min(level),
                *building_part_key,
                len(level),
                roof_z,
                ground_z,
                area,
                area * (roof_z - ground_z),
            )
        )
    assert_rows_equal(
        jobs.model_lod13(spark, data_dir, str(tmp_path)), expected, tolerance=1e-4
    )

    levels = group_by(expected, lambda level: level[1:3])
    solids = rows(load_table(spark, str(tmp_path)))
    assert len(solids) == len(levels)
    for solid in solids:
        faces = [
            [[tuple(p.values()) for p in ring] for ring in face["rings"]]
            for face in solid["faces"]
        ]
        assert_closed(
            faces,
            sum(
                level[-1] for level in levels[solid["identificatie"], solid["part_no"]]
            ),
        )


def test_builds_lod22_solids(spark, data_dir, parts, wings):
    def compute_volume_under_roof(part, ground_z):
        total = 0
        for ring_idx, ring in enumerate(part.rings):
            triangle_fan = ((ring[0], p, q) for p, q in g.edges([ring]))
            signed_volume = sum(
                g.orientation(*t)
                / 2e6
                * (np.mean([part.height(*p) for p in t]) - ground_z)
                for t in triangle_fan
            )
            total += abs(signed_volume) * (-1 if ring_idx else 1)
        return total

    incomplete_keys = {part.wing for part in parts if part.verdict != "ok"}
    expected = []
    for building_part_key, roof_parts in wings.items():
        ground_mm = g.to_mm(min(part.ground_z for part in roof_parts))
        areas = sum(part.area for part in roof_parts), sum(
            part.area / part.unit[2] for part in roof_parts
        )
        volume = sum(
            compute_volume_under_roof(part, ground_mm / 1000) for part in roof_parts
        )
        expected.append(
            (
                *building_part_key,
                len(roof_parts),
                building_part_key in incomplete_keys,
                ground_mm,
                *areas,
                volume,
            )
        )
    actual = rows(jobs.model_lod22(spark, data_dir))
    for row in actual:
        faces, semantics = parse_wkt(row.pop("wkt")), row.pop("semantics")
        assert_closed(faces, row["volume"])
        assert [np.sign(g.area_vector(face[0])[2]) for face in faces] == [
            (-1, 1, 0, 0)[sem] for sem in semantics
        ]
    assert_rows_equal(actual, expected, key=2, tolerance=1e-4)
