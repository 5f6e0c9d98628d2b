"""Parse CityJSON objects into typed structs and serialise them back to JSON.

The nesting depth of ``boundaries`` depends on the geometry type and is often wrong in the input,
so they are kept as compact JSON text until a caller requests a specific depth. Unparsed members
are preserved in ``rest``, which makes the round trip lossless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from gableworks.functions.basics import let, format_metres, to_mm
from gableworks.functions.json_values import (
    NUMBER_PATTERN,
    as_list,
    as_members,
    as_json,
    as_typed,
    has_nesting_depth,
    to_json_array,
    get_member,
    parse_members,
    quote_string,
    triple_pattern,
    with_member,
)
from gableworks.functions.solids import LODS

INDEX_PATTERN = r"\d++"
POSITION_PATTERN = triple_pattern(NUMBER_PATTERN)
_OBJECT_FIELDS = (
    "object_id",
    "object_type",
    "parent_id",
    "is_root",
    "children",
    "attributes_json",
    "integers",
    "geometry",
    "rest",
)


def _remaining_members_json(value: str, key: str, is_extracted: str) -> str:
    remaining_json = (
        f"to_json(map_filter({as_members(value)}, (name, content) -> name != '{key}'))"
    )
    return f"IF({is_extracted}, {remaining_json}, to_json({value}))"


def _semantic_values(values: str) -> str:
    """Parse ``semantics.values`` per shell and face, with null for anything that is not a JSON integer."""
    has_expected_schema = "schema_of_variant(sems) = 'ARRAY<ARRAY<BIGINT>>'"
    elementwise_cast = f"""transform({as_list("sems")},
        shell -> transform({as_list("shell")}, sem -> {as_typed("sem", "int")}))"""
    direct_cast = (
        f"IF({has_expected_schema}, try_cast(sems AS array<array<int>>), NULL)"
    )
    return let("sems", values, f"coalesce({direct_cast}, {elementwise_cast})")


def parse_geometries(entries: str) -> str:
    """Parse each entry of a geometry list into ``struct<type, lod, boundaries, semantic_values, rest>``."""
    is_array = "startswith(nested, '[')"
    parsed = f"""struct(
        {as_typed(get_member("shape", "type"), "string")} AS type,
        {as_typed(get_member("shape", "lod"), "string")} AS lod,
        IF({is_array}, nested, NULL) AS boundaries,
        {_semantic_values(get_member("shape", "semantics.values"))} AS semantic_values,
        {_remaining_members_json("shape", "boundaries", is_array)} AS rest)"""
    boundaries = f"to_json({get_member('shape', 'boundaries')})"
    return f"transform({entries}, shape -> {let('nested', boundaries, parsed)})"


def parse_object(entry: str) -> str:
    """Parse a ``CityObjects`` map entry (``key``, ``value``) into a struct.

    1.0 is serialised to JSON as 1, so ``integers`` lists the attributes that were integers in the input.
    """
    body = f"{entry}.value"
    parents = as_json(get_member(body, "parents"))
    parsed = f"""struct(
        {entry}.key AS object_id,
        {as_typed(get_member(body, "type"), "string")} AS object_type,
        {as_typed(get_member(body, "parents[0]"), "string")} AS parent_id,
        coalesce({parents} = '[]', true) AS is_root,
        transform({as_list(body, "children")}, id -> {as_typed("id", "string")}) AS children,
        {as_json(get_member(body, "attributes"))} AS attributes_json,
        map_keys(map_filter({as_members(body, "attributes")},
            (name, content) -> schema_of_variant(content) = 'BIGINT')) AS integers,
        {parse_geometries("shapes")} AS geometry,
        {_remaining_members_json(body, "geometry", "shapes IS NOT NULL")} AS rest)"""
    return let("shapes", as_list(body, "geometry"), parsed)


def parse_content(
    text: str, member_names: Sequence[str], vertex_type: str = "array<bigint>"
) -> str:
    """Parse the named members, ``CityObjects`` and ``vertices`` of a document or feature; null on failure."""
    member_schema = "".join(f"{name}: variant, " for name in member_names)
    return parse_members(
        text,
        f"{member_schema}CityObjects: map<string, variant>, vertices: array<{vertex_type}>",
    )


def content_parse_error(text: str) -> str:
    """Return the error code for text that :func:`parse_content` rejects even with ``variant`` vertices."""
    minimal_parse = parse_members(
        text, "CityObjects: struct<_none: string>, vertices: array<string>"
    )
    return f"IF({minimal_parse} IS NULL, 'bad_json', 'too_large')"


def parse_objects(members: str) -> str:
    """Parse a ``CityObjects`` map into an array of structs sorted by id, keeping the last entry per id."""
    is_last = "at + array_position(reverse(entries.key), entry.key) = size(entries)"
    last_entries = f"filter(entries, (entry, at) -> {is_last})"
    deduplicated = f"IF(size(array_distinct(entries.key)) = size(entries), entries, {last_entries})"
    entries = let("entries", f"map_entries({members})", deduplicated)
    return f"sort_array(transform({entries}, entry -> {parse_object('entry')}))"


def get_attribute(city_object: str, attributes: str, name: str, sql_type: str) -> str:
    """Extract an attribute as ``sql_type``. ``attributes`` is the object's parsed ``attributes_json``."""
    value = as_typed(get_member(attributes, name), sql_type)
    return (
        f"IF(array_contains({city_object}.integers, '{name}'), {value}, NULL)"
        if sql_type.endswith("int")
        else value
    )


def parse_stored_vertices(raw_vertices: str) -> str:
    """Convert integer arrays to ``struct<x, y, z>``; null unless each has three numbers of at most 18 digits."""
    all_valid = f"""forall({raw_vertices}, v -> size(v) = 3 AND v[0] ^ v[1] ^ v[2] IS NOT NULL
        AND array_min(v) > {-(10**18)} AND array_max(v) < {10**18})"""
    return f"IF({all_valid}, transform({raw_vertices}, v -> struct(v[0] x, v[1] y, v[2] z)), NULL)"


def decode_vertices(
    stored_vertices: str, scale: str = "scale", translate: str = "translate"
) -> str:
    """Convert stored vertices to integer millimetres using a CityJSON transform."""
    coords = (
        f"{to_mm(f'v.{axis} * {scale}[{i}] + {translate}[{i}]')} AS {axis}"
        for i, axis in enumerate("xyz")
    )
    return f"transform({stored_vertices}, v -> struct({', '.join(coords)}))"


def encode_vertices(
    vertices: str, scale: str = "scale", translate: str = "translate"
) -> str:
    """Quantise millimetre vertices to the nearest stored integers using a CityJSON transform."""
    coords = (
        f"bigint(round((v.{axis} / 1000 - {translate}[{i}]) / {scale}[{i}])) AS {axis}"
        for i, axis in enumerate("xyz")
    )
    return f"transform({vertices}, v -> struct({', '.join(coords)}))"


def concat_boundaries(objects: str) -> str:
    """Concatenate the boundaries of all geometries in an array of objects into one string."""
    return f"array_join(transform({objects}, o -> array_join(o.geometry.boundaries, ',')), ',')"


def vertex_indices(boundaries: str, index_type: str = "int") -> str:
    """Extract the indices from boundaries text, keeping duplicates. A whole document may need ``bigint``."""
    return rf"try_cast(regexp_extract_all({boundaries}, r'{INDEX_PATTERN}', 0) AS array<{index_type}>)"


def indices_are_valid(boundaries: str, n_vertices: str) -> str:
    """Check that every leaf value in boundaries text is an index below ``n_vertices``."""
    only_indices = r"indexed RLIKE r'^(?:[\[\],]|\d{1,18}+(?!\d))*+$'"
    in_range = f"coalesce(array_max({vertex_indices('indexed', 'bigint')}) < {n_vertices}, true)"
    return let("indexed", boundaries, f"{only_indices} AND {in_range}")


def referenced_vertices(boundaries: str, vertices: str = "vertices") -> str:
    """Return the vertices referenced by boundaries text, one per distinct index."""
    return (
        f"transform(array_distinct({vertex_indices(boundaries)}), at -> {vertices}[at])"
    )


def position_to_json(vertex: str) -> str:
    """Serialise a millimetre vertex as the JSON array ``[x,y,z]`` in metres."""
    return to_json_array(
        f"array({', '.join(format_metres(f'{vertex}.{axis}') for axis in 'xyz')})"
    )


def stored_vertices_to_json(stored_vertices: str) -> str:
    """Serialise stored integer vertices as comma-separated JSON triples, without the outer brackets."""
    return f"array_join(transform({stored_vertices}, v -> concat('[', v.x, ',', v.y, ',', v.z, ']')), ',')"


def _replace_indices(
    boundaries: str, map_index: Callable[[str], str], index_type: str = "int"
) -> str:
    digits = "trim(BOTH '[]' FROM piece)"
    replacement = f"string({map_index(f'try_cast({digits} AS {index_type})')})"
    return f"""array_join(transform(split({boundaries}, ','),
        piece -> coalesce(replace(piece, {digits}, {replacement}), piece)), ',')"""


def remap_vertex_indices(
    objects: str, map_index: Callable[[str], str], index_type: str = "int"
) -> str:
    """Remap the vertex indices of parsed objects; ``map_index`` maps an index expression to its replacement."""
    geometry = f"""transform(item.geometry, shape -> struct(shape.type AS type, shape.lod AS lod,
        {_replace_indices("shape.boundaries", map_index, index_type)} AS boundaries,
        shape.semantic_values AS semantic_values, shape.rest AS rest))"""
    fields = {name: f"item.{name}" for name in _OBJECT_FIELDS} | {"geometry": geometry}
    fields_sql = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    return f"transform({objects}, item -> struct({fields_sql}))"


def geometry_to_json(
    geometry: str, map_index: Callable[[str], str] | None = None
) -> str:
    """Serialise a geometry list as JSON, optionally remapping indices as in :func:`remap_vertex_indices`."""
    boundaries = (
        _replace_indices("shape.boundaries", map_index)
        if map_index
        else "shape.boundaries"
    )
    entry = with_member("shape.rest", "boundaries", boundaries)
    return to_json_array(f"transform({geometry}, shape -> {entry})")


def object_to_json_member(
    city_object: str, map_index: Callable[[str], str] | None = None
) -> str:
    """Serialise an object as a ``CityObjects`` member of the form ``"id":{...}``."""
    body = with_member(
        f"{city_object}.rest",
        "geometry",
        geometry_to_json(f"{city_object}.geometry", map_index),
    )
    return f"concat({quote_string(f'{city_object}.object_id')}, ':', {body})"


def feature_to_json() -> str:
    """Build a single-line CityJSONFeature from a row's ``bid``, ``objects`` and ``stored`` vertices."""
    entries = (
        f"array_join(transform(objects, item -> {object_to_json_member('item')}), ',')"
    )
    return f"""concat('{{"type":"CityJSONFeature","id":', {quote_string("bid")},
        ',"CityObjects":{{', {entries}, '}},"vertices":[', {stored_vertices_to_json("stored")}, ']}}')"""


def parse_boundaries(text: str, depth: int, vertices: str | None = None) -> str:
    """Parse boundaries text into vertex arrays nested ``depth`` deep; null if the depth does not match.

    Leaf values are indices into ``vertices`` if it is given, otherwise ``[x, y, z]`` in metres.
    """
    if vertices:
        leaf_pattern = INDEX_PATTERN
        sql_type = "int"
        decoded = f"{vertices}[level0]"
    else:
        coords = (f"{to_mm(f'level0[{i}]')} AS {axis}" for i, axis in enumerate("xyz"))
        leaf_pattern = POSITION_PATTERN
        sql_type = "array<double>"
        decoded = f"struct({', '.join(coords)})"
    sql_type = "array<" * depth + sql_type + ">" * depth
    for level in range(depth):
        outer = (
            f"level{level + 1}"
            if level + 1 < depth
            else f"from_json({text}, '{sql_type}')"
        )
        decoded = f"transform({outer}, level{level} -> {decoded})"
    return f"IF({has_nesting_depth(text, depth, leaf_pattern)}, {decoded}, NULL)"


def highest_lod_faces(geometry: str, vertices: str) -> str:
    """Return the polygons of the correctly nested ``Solid`` or ``MultiSurface`` with the highest LoD (last on ties)."""
    shells = "CASE shape.type WHEN 'Solid' THEN shape.boundaries"
    shells += " WHEN 'MultiSurface' THEN concat('[', shape.boundaries, ']') END"
    candidates = f"transform({geometry}, (shape, at) -> struct(shape.lod AS lod, at AS at, {shells} AS shells))"
    best_candidate = f"array_max(filter({candidates}, one -> one.lod IS NOT NULL AND {has_nesting_depth('one.shells', 4, INDEX_PATTERN)}))"
    return let(
        "finest",
        best_candidate,
        f"coalesce(flatten({parse_boundaries('finest.shells', 4, vertices)}), array())",
    )


def solids_by_lod(
    geometry: str, vertices: str | None = None, lods: tuple[str, ...] = LODS
) -> str:
    """Return an object's last correctly nested ``Solid`` for each LoD, as ``struct<lod, faces>``."""
    has_valid_nesting = has_nesting_depth(
        "shape.boundaries", 4, INDEX_PATTERN if vertices else POSITION_PATTERN
    )
    selected_solids = f"""filter(transform(array({", ".join(map(repr, lods))}), label -> try_element_at(
        filter({geometry}, shape -> shape.type = 'Solid' AND shape.lod = label AND {has_valid_nesting}),
        -1)), shape -> shape IS NOT NULL)"""
    faces = f"""flatten(transform({parse_boundaries("solid.boundaries", 4, vertices)},
        (shell, shell_no) -> transform(shell, (rings, face_no) ->
            struct(shell_no, get(get(solid.semantic_values, shell_no), face_no) AS sem, rings))))"""
    return f"transform({selected_solids}, solid -> struct(solid.lod AS lod, {faces} AS faces))"
