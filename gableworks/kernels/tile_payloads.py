"""Binary 3D tile payloads: glTF meshes and instanced models."""

from __future__ import annotations

import json
import struct
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# From the glTF 2.0 specification.
_FLOAT = 5126
_LINES = 1
_JSON_CHUNK = b"JSON"
_BINARY_CHUNK = b"BIN\0"
_Y_UP = np.array([[1, 0, 0], [0, 0, -1], [0, 1, 0]])
# sRGB-to-linear lookup table, since glTF stores colours as linear intensities.
_SRGB = np.arange(256) / 255
_LINEAR = np.where(
    _SRGB <= 0.04045, _SRGB / 12.92, ((_SRGB + 0.055) / 1.055) ** 2.4
).astype("<f4")


class Mesh(NamedTuple):
    """Geocentric triangles and line segments, ordered by feature id, with one sRGB colour per triangle."""

    triangles: np.ndarray
    colours: np.ndarray
    triangle_items: np.ndarray
    outlines: np.ndarray
    outline_items: np.ndarray
    attributes: Mapping[str, pa.Array]


def _pad_to_alignment(content: bytes, pad_byte: bytes = b"\0", lead: int = 0) -> bytes:
    return content + pad_byte * (-(lead + len(content)) % 8)


class _Buffer:
    """The binary chunk of a glTF file, with the buffer views and accessors that describe it."""

    def __init__(self) -> None:
        self.content = bytearray()
        self.views = []
        self.accessors = []

    def view(self, content: bytes) -> int:
        content = content or b"\0"
        self.views.append(
            {"buffer": 0, "byteOffset": len(self.content), "byteLength": len(content)}
        )
        self.content += _pad_to_alignment(content)
        return len(self.views) - 1

    def accessor(self, values: np.ndarray) -> int:
        values = values.astype("<f4").reshape(len(values), -1)
        accessor = {
            "bufferView": self.view(values.tobytes()),
            "componentType": _FLOAT,
            "count": len(values),
            "type": "VEC3" if values.shape[1] == 3 else "SCALAR",
            "min": values.min(axis=0).tolist(),
            "max": values.max(axis=0).tolist(),
        }
        self.accessors.append(accessor)
        return len(self.accessors) - 1

    def strings(self, values: Sequence[str]) -> dict[str, int]:
        encoded = [value.encode() for value in values]
        offsets = np.cumsum([0, *map(len, encoded)]).astype("<u4")
        return {
            "values": self.view(b"".join(encoded)),
            "stringOffsets": self.view(offsets.tobytes()),
        }


def _build_primitives(buffer: _Buffer, mesh: Mesh, centre: np.ndarray) -> list[dict]:
    def build_primitive(
        shapes: np.ndarray, feature_ids: np.ndarray, **shape_attrs: np.ndarray
    ) -> dict:
        values = {"_FEATURE_ID_0": feature_ids, **shape_attrs}
        accessors = {
            name: buffer.accessor(np.repeat(v, shapes.shape[1], axis=0))
            for name, v in values.items()
        }
        feature_id_set = {
            "featureCount": len(np.unique(feature_ids)),
            "attribute": 0,
            "propertyTable": 0,
        }
        return {
            "attributes": {
                "POSITION": buffer.accessor(shapes.reshape(-1, 3)),
                **accessors,
            },
            "extensions": {"EXT_mesh_features": {"featureIds": [feature_id_set]}},
        }

    triangles, segments = (
        (positions - centre) @ _Y_UP for positions in (mesh.triangles, mesh.outlines)
    )
    normals = np.cross(
        triangles[:, 1] - triangles[:, 0], triangles[:, 2] - triangles[:, 0]
    )
    normals[~normals.any(axis=1), 1] = 1
    shading = {
        "NORMAL": normals / np.linalg.norm(normals, axis=1, keepdims=True),
        "COLOR_0": _LINEAR[mesh.colours],
    }
    primitives = [
        build_primitive(triangles, mesh.triangle_items, **shading) | {"material": 0}
    ]
    if len(segments):
        primitives.append(
            build_primitive(segments, mesh.outline_items)
            | {"mode": _LINES, "material": 1}
        )
    return primitives


def _encode_property(buffer: _Buffer, values: pa.Array) -> tuple[dict, dict]:
    """Encode an attribute and return its definition and storage. An unused value is the sentinel for null."""
    if pa.types.is_integer(values.type):
        no_data = min([0, *values.drop_null().to_pylist()]) - 1
        storage = {
            "values": buffer.view(
                values.cast(pa.int64()).fill_null(no_data).to_numpy().tobytes()
            )
        }
        return {"type": "SCALAR", "componentType": "INT64", "noData": no_data}, storage
    strings = values.cast(pa.string())
    no_data = ""
    used_values = set(strings.to_pylist())
    while no_data in used_values:
        no_data += " "
    return {"type": "STRING", "noData": no_data}, buffer.strings(
        strings.fill_null(no_data).to_pylist()
    )


def _build_metadata(
    buffer: _Buffer, attributes: Mapping[str, pa.Array], class_name: str
) -> dict:
    definitions, storage = zip(
        *(_encode_property(buffer, values) for values in attributes.values())
    )
    count = len(next(iter(attributes.values())))
    table = {
        "class": class_name,
        "count": count,
        "properties": dict(zip(attributes, storage)),
    }
    classes = {class_name: {"properties": dict(zip(attributes, definitions))}}
    return {"schema": {"id": "city", "classes": classes}, "propertyTables": [table]}


def encode_mesh_tile(mesh: Mesh, class_name: str = "building") -> bytes:
    """Encode a mesh as binary glTF, with pickable features whose attributes belong to a metadata class."""
    buffer = _Buffer()
    centre = (mesh.triangles.min(axis=(0, 1)) + mesh.triangles.max(axis=(0, 1))) / 2
    primitives = _build_primitives(buffer, mesh, centre)
    metadata = _build_metadata(buffer, mesh.attributes, class_name)
    document = {
        "asset": {"version": "2.0"},
        "extensionsUsed": ["EXT_mesh_features", "EXT_structural_metadata"],
        "extensions": {"EXT_structural_metadata": metadata},
        "scene": 0,
        "scenes": [{"nodes": [0]}],
        "nodes": [{"mesh": 0, "translation": (centre @ _Y_UP).tolist()}],
        "meshes": [{"primitives": primitives}],
        "materials": [
            {"pbrMetallicRoughness": {"metallicFactor": 0}, "doubleSided": True},
            {"pbrMetallicRoughness": {"baseColorFactor": [0, 0, 0, 1]}},
        ],
        "accessors": buffer.accessors,
        "bufferViews": buffer.views,
        "buffers": [{"byteLength": len(buffer.content)}],
    }
    chunks = {
        _JSON_CHUNK: _pad_to_alignment(json.dumps(document).encode(), b" ", lead=4),
        _BINARY_CHUNK: buffer.content,
    }
    body = b"".join(
        struct.pack("<I4s", len(content), chunk_type) + content
        for chunk_type, content in chunks.items()
    )
    return struct.pack("<4sII", b"glTF", 2, 12 + len(body)) + body


def decode_mesh_tile(content: bytes) -> Mesh:
    """Decode a binary glTF tile written by :func:`encode_mesh_tile`."""
    (json_size,) = struct.unpack_from("<I", content, 12)
    document = json.loads(content[20 : 20 + json_size])

    def read_view(index: int) -> bytes:
        start = 28 + json_size + document["bufferViews"][index]["byteOffset"]
        return content[start : start + document["bufferViews"][index]["byteLength"]]

    def read_attribute(primitive: dict, name: str) -> np.ndarray:
        accessor = document["accessors"][primitive["attributes"][name]]
        return np.frombuffer(read_view(accessor["bufferView"]), "<f4").reshape(
            accessor["count"], -1
        )

    def read_shapes(primitive: dict, n_verts: int) -> tuple[np.ndarray, np.ndarray]:
        positions = (
            read_attribute(primitive, "POSITION")
            + np.array(document["nodes"][0]["translation"])
        ) @ _Y_UP.T
        return positions.reshape(-1, n_verts, 3), read_attribute(
            primitive, "_FEATURE_ID_0"
        )[::n_verts, 0].astype(int)

    def read_property(definition: dict, storage: dict) -> pa.Array:
        raw = read_view(storage["values"])
        if definition["type"] == "STRING":
            values = [
                raw[a:b].decode()
                for a, b in pairwise(
                    np.frombuffer(read_view(storage["stringOffsets"]), "<u4")
                )
            ]
        else:
            values = np.frombuffer(raw, "<i8").tolist()
        return pa.array(
            [None if value == definition["noData"] else value for value in values]
        )

    metadata = document["extensions"]["EXT_structural_metadata"]
    (table,), (faces, *lines) = (
        metadata["propertyTables"],
        document["meshes"][0]["primitives"],
    )
    definitions = metadata["schema"]["classes"][table["class"]]["properties"]
    attributes = {
        name: read_property(definitions[name], storage)
        for name, storage in table["properties"].items()
    }
    triangles, ids = read_shapes(faces, 3)
    outlines = (
        read_shapes(lines[0], 2) if lines else (np.empty((0, 2, 3)), np.empty(0, int))
    )
    return Mesh(
        triangles,
        np.searchsorted(_LINEAR, read_attribute(faces, "COLOR_0")[::3]),
        ids,
        *outlines,
        attributes,
    )


def encode_instanced_tile(
    model_uri: str, instances: Mapping[str, np.ndarray], attributes: Mapping[str, list]
) -> bytes:
    """Encode an ``i3dm`` tile that places an external model at each geocentric ``POSITION`` in ``instances``."""
    positions, binary = instances["POSITION"], b""
    centre = positions.mean(axis=0)
    features = {"INSTANCES_LENGTH": len(positions), "RTC_CENTER": centre.tolist()}
    for name, values in {**instances, "POSITION": positions - centre}.items():
        features[name] = {"byteOffset": len(binary)}
        binary += _pad_to_alignment(values.astype("<f4").tobytes())
    feature_json, batch_json = (
        _pad_to_alignment(json.dumps(table).encode(), b" ")
        for table in (features, attributes)
    )
    body = (
        feature_json + binary + batch_json + _pad_to_alignment(model_uri.encode(), b" ")
    )
    sizes = len(feature_json), len(binary), len(batch_json), 0
    return struct.pack("<4s7I", b"i3dm", 1, 32 + len(body), *sizes, 0) + body
