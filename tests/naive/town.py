"""Reference implementation of per-building footprint and point cloud processing."""

from __future__ import annotations

import datetime as dt
import math
from functools import cached_property
from itertools import product

import numpy as np
import pandas as pd

from tests.compare import group_by, table
from tests.naive import geometry as g


def is_adjusted_gps_time(times):
    return (abs(times) < 2e9) & ((times < 0) | (times > 604800))


class Crop:
    """A survey's point cloud cropped to the area around one building."""

    def __init__(self, building, survey, columns):
        self.building = building
        self.survey = survey
        self.name = survey["source_name"]
        self.columns = columns
        self.classes = columns["classification"]
        self.x, self.y, self.z = (columns[f"{axis}_mm"] for axis in "xyz")
        self.inside = g.inside(building.rings, self.x, self.y)
        self.key = (building.bid, self.name)
        self.roof = np.column_stack([self.x, self.y, self.z])[
            self.inside & (self.classes == 6)
        ]

    @cached_property
    def raster(self):
        points = zip(
            (self.x // 500).tolist(), (self.y // 500).tolist(), self.z.tolist()
        )
        return {
            cell: [p[2] for p in cell_points]
            for cell, cell_points in group_by(points, lambda p: p[:2]).items()
        }

    @cached_property
    def empty(self):
        return self.building.cells - self.raster.keys()

    @property
    def fraction(self):
        return (
            len(self.empty) / len(self.building.cells)
            if self.building.cells
            else 1.0 - self.inside.any()
        )

    @cached_property
    def radius(self):
        if self.empty == self.building.cells:
            return None
        dilated_cells = {
            (x + dx, y + dy)
            for x, y in self.empty
            for dx, dy in product((-1, 0, 1), repeat=2)
        }
        boundary_cells = np.array(list(dilated_cells - self.empty))
        return max(
            (np.hypot(*(boundary_cells - cell).T).min() / 2 for cell in self.empty),
            default=0.0,
        )

    @cached_property
    def dating(self):
        times = self.columns["gps_time"]
        years = self.columns["file_year"]
        if self.survey["survey_year"] is not None:
            return self.survey["survey_year"], "configured"
        if is_adjusted_gps_time(times).any():
            return (
                dt.datetime.fromtimestamp(
                    times[is_adjusted_gps_time(times)].max() + 1315964800, dt.UTC
                ).year,
                "gps",
            )
        return (
            (int(years[years > 0].max()), "file")
            if (years > 0).any()
            else (None, "unknown")
        )

    @property
    def year(self):
        return self.dating[0]

    @property
    def ground(self):
        heights = self.z[self.classes == 2]
        return int(g.percentile(heights, 5) if len(heights) else self.z.min())

    def compare(self, other):
        shared_cells = self.building.cells - self.empty - other.empty
        n_changed = sum(
            abs(max(self.raster[cell]) - max(other.raster[cell])) > 1000
            for cell in shared_cells
        )
        return (
            len(shared_cells),
            n_changed,
            2 * n_changed >= len(shared_cells) if shared_cells else None,
        )


class Building:
    """A valid footprint and its derived measurements."""

    def __init__(self, town, row, rings):
        self.town = town
        self.row = row
        self.rings = rings
        self.bid = row["identificatie"]
        self.area = g.area(rings)
        self.box = g.bounds(sum(rings, []), 2)
        self.tile = tuple(
            (self.box[axis] + self.box[axis + 2]) // 2_500_000 for axis in (0, 1)
        )

    @cached_property
    def cells(self):
        return g.cells(self.rings)

    @cached_property
    def crops(self):
        nearby_indices = self.town.points_in(
            np.add(self.box, (-2000, -2000, 2000, 2000))
        )
        points = self.town.points
        indices_by_source = {
            s["source_name"]: nearby_indices[
                points["source_name"][nearby_indices] == s["source_name"]
            ]
            for s in self.town.surveys
        }
        return {
            s["source_name"]: Crop(
                self,
                s,
                {
                    name: column[indices_by_source[s["source_name"]]]
                    for name, column in points.items()
                },
            )
            for s in self.town.surveys
        }

    @cached_property
    def choice(self):
        def recency_key(crop):
            return (math.inf if crop.year is None else -crop.year, crop.name)

        year_built = self.row["oorspronkelijkbouwjaar"]
        candidates = [
            c
            for c in self.crops.values()
            if c.inside.any() and (None in (c.year, year_built) or c.year >= year_built)
        ]
        primary_crops = [
            crop for crop in candidates if not crop.survey["select_only_for_date"]
        ]
        if not primary_crops:
            return (
                (min(candidates, key=recency_key), "date_only")
                if candidates
                else (None, "no_source")
            )
        if high_coverage_crops := [
            crop for crop in primary_crops if crop.fraction <= 0.1
        ]:
            selected, reason = (
                min(
                    high_coverage_crops,
                    key=lambda c: (c.survey["quality"], recency_key(c)),
                ),
                "preferred",
            )
        else:
            selected, reason = (
                min(primary_crops, key=lambda c: (c.fraction, recency_key(c))),
                "best_coverage",
            )
        newer_changed_crops = [
            c
            for c in candidates
            if None not in (c.year, selected.year)
            and c.year > selected.year
            and c.compare(selected)[2]
        ]
        return (
            (min(newer_changed_crops, key=recency_key), "newer_changed")
            if newer_changed_crops
            else (selected, reason)
        )

    @property
    def chosen(self):
        return self.choice[0]

    @property
    def block_only(self):
        return bool(
            self.row["kas_warenhuis"]
            or (self.chosen and self.chosen.survey["force_low_lod"])
        )

    @cached_property
    def block(self):
        """Return the block model as ``(source_name, status, ground_mm, top_mm, volume)``."""
        if not (crop := self.chosen):
            return None, "no_source", None, None, None
        if not len(crop.roof):
            return crop.name, "no_points", crop.ground, None, None
        top_mm = int(g.percentile(crop.roof[:, 2], 70))
        if top_mm <= crop.ground:
            return crop.name, "no_height", crop.ground, top_mm, None
        return (
            crop.name,
            "ok",
            crop.ground,
            top_mm,
            self.area * (top_mm - crop.ground) / 1000,
        )

    @property
    def n_faces(self):
        return 2 + sum(a != b for a, b in g.edges(self.rings))

    def touches(self, other):
        edge_pairs = product(g.edges(self.rings), g.edges(other.rings))
        return any(
            g.segments_cross(e, f)
            or g.is_within_distance(e[0], f, 50)
            or g.is_within_distance(f[0], e, 50)
            for e, f in edge_pairs
        ) or any(
            g.inside(a.rings, *b.rings[0][0]) for a, b in ((self, other), (other, self))
        )


class Town:
    """The building register and point cloud surveys loaded from a data directory."""

    def __init__(self, data_dir, row_filter=lambda row: True):
        self.data_dir = data_dir
        self.surveys = table(data_dir, "cloud_sources")
        self.register = list(filter(row_filter, table(data_dir, "footprints")))
        rows_with_id = (
            row for row in self.register if (row["identificatie"] or "").strip(" ")
        )
        self.versions = group_by(rows_with_id, lambda row: row["identificatie"])
        self.current = {
            bid: max(
                rows,
                key=lambda r: (
                    r["voorkomenidentificatie"] is not None,
                    r["voorkomenidentificatie"],
                    r["fid"],
                ),
            )
            for bid, rows in self.versions.items()
        }
        self.by_id = {
            bid: Building(self, row, rings)
            for bid, row in self.current.items()
            if (rings := g.parse_valid_rings(row["geom"]))
        }
        self.buildings = list(self.by_id.values())

    @cached_property
    def frame(self):
        return pd.read_parquet(f"{self.data_dir}/cloud_points.parquet")

    @cached_property
    def known(self):
        return self.frame[
            self.frame.source_name.isin([s["source_name"] for s in self.surveys])
        ].sort_values("x_mm")

    @cached_property
    def points(self):
        return {name: np.asarray(column.values) for name, column in self.known.items()}

    def points_in(self, bbox):
        indices = np.arange(*np.searchsorted(self.points["x_mm"], (bbox[0], bbox[2])))
        return indices[
            (bbox[1] <= self.points["y_mm"][indices])
            & (self.points["y_mm"][indices] < bbox[3])
        ]

    @property
    def pairs(self):
        return [crop for building in self.buildings for crop in building.crops.values()]

    @property
    def crops(self):
        return [crop for crop in self.pairs if len(crop.z)]

    @property
    def blocks(self):
        return [building for building in self.buildings if building.block[1] == "ok"]

    @cached_property
    def detailed_roofs(self):
        """Return the deduplicated roof points of each building eligible for detailed modelling."""
        eligible_buildings = (
            b
            for b in self.buildings
            if b.chosen and len(b.chosen.roof) and not b.block_only
        )
        return {
            building.bid: np.unique(building.chosen.roof, axis=0)
            for building in eligible_buildings
        }

    @cached_property
    def neighbours(self):
        bboxes = np.array([building.box for building in self.buildings])
        within_tolerance = (bboxes[:, None, :2] <= bboxes[None, :, 2:] + 50).all(axis=2)
        candidate_pairs = (
            (self.buildings[a], self.buildings[b])
            for a, b in np.argwhere(within_tolerance & within_tolerance.T)
        )
        return [(a, b) for a, b in candidate_pairs if a.bid < b.bid and a.touches(b)]
