"""Reference parsing of CityJSON files and stored city objects using the standard library."""

from __future__ import annotations

import json
import re
from functools import cached_property
from types import SimpleNamespace

from tests.compare import group_by, table
from tests.naive import geometry as g

LODS = ("1.2", "1.3", "2.2")


def load(text, expected_type=dict):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def get_nested(value, *path):
    for key in path:
        if isinstance(value, dict) and isinstance(key, str):
            value = value.get(key)
        elif (
            isinstance(value, list)
            and isinstance(key, int)
            and -len(value) <= key < len(value)
        ):
            value = value[key]
        else:
            return None
    return value


def int_or_none(value):
    return value if type(value) is int else None


def is_triple(value, allowed_types=(int, float)):
    return (
        isinstance(value, list)
        and len(value) == 3
        and all(type(entry) in allowed_types for entry in value)
    )


def is_nested_list(value, depth, is_leaf):
    if not depth:
        return is_leaf(value)
    return (
        isinstance(value, list)
        and bool(value)
        and all(is_nested_list(item, depth - 1, is_leaf) for item in value)
    )


def flatten(value):
    return (
        [leaf for item in value for leaf in flatten(item)]
        if isinstance(value, list)
        else [value]
    )


def map_nested(value, convert):
    return (
        [map_nested(item, convert) for item in value]
        if isinstance(value, list)
        else convert(value)
    )


def indices(objects):
    return [
        index
        for obj in objects
        for geom in obj.get("geometry") or []
        for index in flatten(geom.get("boundaries", []))
    ]


def has_valid_indices(objects, vertices):
    return all(
        type(index) is int and 0 <= index < len(vertices) for index in indices(objects)
    )


def validate_header(header):
    if get_nested(header, "type") != "CityJSON":
        return "bad_json"
    scale = get_nested(header, "transform", "scale")
    crs = get_nested(header, "metadata", "referenceSystem")
    if not (
        is_triple(scale)
        and is_triple(get_nested(header, "transform", "translate"))
        and min(scale) > 0
    ):
        return "bad_transform"
    return (
        "ok"
        if isinstance(crs, str) and re.search(r"\d*\Z", crs)[0] == "2154"
        else "bad_crs"
    )


def decode(vertices, header):
    transform = header["transform"]
    return [
        tuple(
            g.to_mm(v * s + t)
            for v, s, t in zip(p, transform["scale"], transform["translate"])
        )
        for p in vertices
    ]


def resolve_vertices(obj, vertices):
    """Return the city object with its vertex indices replaced by coordinates in metres."""

    def resolve_boundaries(geom):
        coords_m = map_nested(
            geom.get("boundaries", []),
            lambda index: [value / 1000 for value in vertices[index]],
        )
        return geom | {"boundaries": coords_m} if "boundaries" in geom else geom

    return (
        obj | {"geometry": list(map(resolve_boundaries, obj["geometry"]))}
        if obj.get("geometry")
        else obj
    )


def coords_to_mm(value):
    return (
        tuple(map(g.to_mm, value))
        if is_triple(value)
        else [coords_to_mm(item) for item in value]
    )


def labelled_solids(geometry, is_leaf, convert):
    """Yield ``(lod, shells, faces)`` per level of detail, where each face is ``(shell_no, face_no, sem, rings)``."""
    solids = (
        s
        for s in geometry or []
        if get_nested(s, "type") == "Solid"
        and is_nested_list(s.get("boundaries"), 4, is_leaf)
    )
    for lod, solid in {s["lod"]: s for s in solids if s.get("lod") in LODS}.items():
        shells = convert(solid["boundaries"])
        faces = [
            (i, j, int_or_none(get_nested(solid, "semantics", "values", i, j)), rings)
            for i, shell in enumerate(shells)
            for j, rings in enumerate(shell)
        ]
        yield lod, shells, faces


def last_shell(object_type, geometry):
    """Return ``(rings, sem)`` for each face index in the last shell of a stored BuildingPart."""
    faces = get_nested(geometry, -1, "boundaries", -1)
    semantics = get_nested(geometry, -1, "semantics", "values", -1)
    if object_type != "BuildingPart" or not (
        faces == [] or is_nested_list(faces, 3, is_triple)
    ):
        return []
    count = max(len(faces), len(semantics) if isinstance(semantics, list) else 0)
    return [
        (
            coords_to_mm(faces[i]) if i < len(faces) else None,
            int_or_none(get_nested(semantics, i)),
        )
        for i in range(count)
    ]


def surfaces(object_type, geometry):
    classified_faces = [
        (g.SURFACE_TYPES[sem], rings[:1])
        for rings, sem in last_shell(object_type, geometry)
        if rings and sem in g.SURFACE_TYPES
    ]
    return {
        name: [rings for _, rings in faces]
        for name, faces in group_by(classified_faces, lambda face: face[0]).items()
    }


class City:
    """Model runs, feature files, tile documents and stored city objects loaded from a data directory."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.runs = {run["run_id"]: run for run in table(data_dir, "model_runs")}
        self.stored = [
            SimpleNamespace(**row, geometry=load(row["geometry_json"], list))
            for row in table(data_dir, "city_objects")
        ]
        self.listed = [
            (run_id, line.strip(" \r"))
            for run_id, run in self.runs.items()
            for line in (run["manifest_text"] or "").split("\n")
            if line.strip(" \r")
        ]
        rows_by_file_no = {
            row["file_no"]: row for row in table(data_dir, "model_features")
        }
        manifest_entries = set(self.listed)
        self.files = [
            self._judge(SimpleNamespace(**row), manifest_entries)
            for row in rows_by_file_no.values()
        ]
        self.files.sort(key=lambda file: (file.written_at, file.file_no))
        self.by_id = {
            file.bid: file for file in self.files if file.verdict == "superseded"
        }
        self.features = sorted(self.by_id.values(), key=lambda file: file.bid)
        for file in self.features:
            file.verdict = "ok"

    def _judge(self, file, manifest_entries):
        file.header, feature = load(
            self.runs.get(file.run_id, {}).get("header_json")
        ), load(file.feature_json)
        file.bid, file.objects, raw_vertices = (
            get_nested(feature, key) for key in ("id", "CityObjects", "vertices")
        )
        has_root_object = (
            isinstance(file.bid, str)
            and isinstance(file.objects, dict)
            and file.bid in file.objects
        )
        if validate_header(file.header) != "ok":
            file.verdict = "bad_header"
        elif (file.run_id, file.file_path) not in manifest_entries:
            file.verdict = "unlisted"
        elif not (
            get_nested(feature, "type") == "CityJSONFeature"
            and isinstance(raw_vertices, list)
            and has_root_object
        ):
            file.verdict = "bad_json"
        elif not (
            all(is_triple(p, (int,)) for p in raw_vertices)
            and has_valid_indices(file.objects.values(), raw_vertices)
        ):
            file.verdict = "bad_vertices"
        else:
            file.verdict, file.vertices = "superseded", decode(
                raw_vertices, file.header
            )
        return file

    @cached_property
    def imported(self):
        """Map each object ID to the latest feature that contains it."""
        return {
            object_id: file
            for file in self.files
            if file.verdict == "ok"
            for object_id in file.objects
        }

    @cached_property
    def solids(self):
        solids = []
        for file in self.features:
            part_ids = sorted(
                object_id
                for object_id, obj in file.objects.items()
                if obj.get("type") == "BuildingPart"
            )
            for part_no, object_id in enumerate(part_ids):
                for lod, shells, faces in labelled_solids(
                    file.objects[object_id].get("geometry"),
                    lambda leaf: type(leaf) is int,
                    lambda boundaries, file=file: map_nested(
                        boundaries, file.vertices.__getitem__
                    ),
                ):
                    solid = SimpleNamespace(
                        key=(file.bid, part_no, lod),
                        lod=lod,
                        object_id=object_id,
                        file=file,
                        faces=faces,
                    )
                    solid.volume, solid.errors = g.volume(shells), g.errors(shells)
                    solid.polygons, solid.corners = sum(shells, []), set(
                        flatten(shells)
                    )
                    solids.append(solid)
        return solids

    @cached_property
    def models(self):
        return dict(group_by(self.solids, lambda solid: (solid.file.bid, solid.lod)))

    @cached_property
    def split(self):
        """Split tiles into features, mapping each root ID to ``(tile_id, objects, vertices, document)``."""
        features = {}
        for tile in sorted(
            table(self.data_dir, "city_tiles"), key=lambda tile: tile["tile_id"]
        ):
            document = load(tile["tile_json"])
            objects, raw_vertices = get_nested(document, "CityObjects"), get_nested(
                document, "vertices"
            )
            if (
                validate_header(document) != "ok"
                or not isinstance(objects, dict)
                or not isinstance(raw_vertices, list)
            ):
                continue
            if not all(is_triple(p, (int,)) for p in raw_vertices):
                continue
            vertices = decode(raw_vertices, document)
            for root_id in (
                object_id
                for object_id, obj in objects.items()
                if not obj.get("parents")
            ):
                subtree_ids = [root_id]
                for object_id in subtree_ids:
                    subtree_ids += {
                        c
                        for c in objects[object_id].get("children", [])
                        if c in objects and c not in subtree_ids
                    }
                if has_valid_indices(
                    [objects[object_id] for object_id in subtree_ids], raw_vertices
                ):
                    features[root_id] = (
                        tile["tile_id"],
                        {object_id: objects[object_id] for object_id in subtree_ids},
                        vertices,
                        document,
                    )
        return features
