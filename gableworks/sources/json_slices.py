"""A splittable reader for files that contain a single JSON object of any size.

A task cannot tell from its byte range alone whether it starts inside a string, or at what nesting depth.
Each task therefore summarises its range for both cases, and a prefix sum over the summaries, a few numbers
per range, determines which case applies (following Ge et al. 2019). This locates a comma in every range
that separates two top-level members, or two entries of a member. The file is split at those commas, and each
*slice* is wrapped in brackets to form a standalone JSON object. The file is valid if all its slices are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from gableworks.kernels.json_outline import summarise_chunk, collapse_whitespace
from gableworks.operators.frames import derive, union_by_name
from gableworks.sources.files import read_bytes, read_chunks
from gableworks.sources.storage import (
    MAX_VALUE_BYTES,
    RANGE_BYTES,
    byte_ranges,
    deal_ranges,
    per_location,
)
from gableworks.sources.workspace import materialise

_OUTLINE_SCHEMA = """flips boolean,
    readings array<struct<rise: bigint, commas: array<struct<depth: bigint, first: bigint, last: bigint>>>>"""
_MEMBER_PREFIX_PATTERN = re.compile(
    rb'\s*[{,]\s*(?P<opening>(?P<name>"(?:[^"\\]|\\.)*+")\s*:\s*[\[{])'
)
_MAX_MEMBER_PREFIX_BYTES = 1 << 16
_CLOSING_BRACKETS = {b"[": b"]}", b"{": b"}}"}


def _outline_range(location: str, start: int, end: int) -> Iterator[dict]:
    n_backslashes = 0
    while preceding := read_bytes(
        location,
        offset := max(start - n_backslashes - 64, 0),
        start - n_backslashes - offset,
    ):
        n_backslashes += len(preceding) - len(stripped := preceding.rstrip(b"\\"))
        if stripped:
            break
    yield summarise_chunk(
        read_bytes(location, start, end - start), n_backslashes % 2 == 1, start
    )


def _read_member_prefix(
    location: str, member_at: int, whole: Sequence[str]
) -> Iterator[dict]:
    """Yield the key and opening bracket of the member after a comma, or nothing if it must not be split."""
    buffer = b""
    for chunk in collapse_whitespace(read_chunks(location, member_at)):
        if (match := _MEMBER_PREFIX_PATTERN.match(buffer := buffer + chunk)) or len(
            buffer
        ) > _MAX_MEMBER_PREFIX_BYTES:
            if match and json.loads(match["name"]) not in whole:
                yield {"opening": match["opening"]}
            return


def _read_slice(
    location: str,
    start: int,
    end: int,
    opening: bytes | None,
    is_cut: bool,
    left_open: bytes | None,
) -> Iterator[dict]:
    """Read the byte range between two split points as a standalone JSON object.

    ``opening`` and ``left_open`` are the prefixes of the members that the range starts and ends inside.
    """
    chunks, n_bytes = [], 0
    for chunk in collapse_whitespace(read_chunks(location, start, end)):
        chunks.append(chunk)
        if (n_bytes := n_bytes + len(chunk)) > MAX_VALUE_BYTES:
            yield {"fault": "too_large"}
            return
    text = b"".join(chunks).strip(b" \t\r\n")
    # Splitting drops the comma, which would otherwise hide a missing value on either side of it.
    if not text or (start and text[:1] in b"]}") or (is_cut and text[-1:] in b"[{"):
        yield {"fault": "bad_json"}
        return
    prefix = b"{" + (opening or b"") if start else b""
    suffix = _CLOSING_BRACKETS[left_open[-1:]] if left_open else b"}" if is_cut else b""
    yield {"content": prefix + text + suffix}


def _find_split_points(outlines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return the ``start`` offset of each slice.

    A slice that starts inside a member also has ``member_at``, the offset of the comma before that member.
    Each range is always split at its first top-level comma, so such a slice contains no other member.
    """
    preceding_window = f"OVER (PARTITION BY {', '.join(file_keys)} ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ranges = derive(
        outlines,
        reading=f"readings[int(coalesce(sum(int(flips)) {preceding_window}, 0) % 2)]",
    )
    ranges = derive(ranges, depth=f"coalesce(sum(reading.rise) {preceding_window}, 0)")
    top_commas, nested_commas = (
        f"get(filter(reading.commas, comma -> depth + comma.depth = {n}), 0)"
        for n in (1, 2)
    )
    ranges = derive(
        derive(ranges, top=top_commas, below=nested_commas),
        member=f"coalesce(max(top.last) {preceding_window}, 0)",
    )
    splits_expr = """IF(start = 0, array(struct(0L AS start, NULL AS member_at)), array(
        struct(IF(top.first < below.first, NULL, below.first + 1) AS start, member AS member_at),
        struct(top.first + 1 AS start, NULL AS member_at)))"""
    return ranges.selectExpr(*file_keys, "n_bytes", f"inline({splits_expr})").filter(
        "start IS NOT NULL"
    )


def read_slices(
    files: DataFrame, whole: Sequence[str] = (), range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the JSON object at each distinct row's ``location`` in slices of about ``range_bytes``.

    A slice's ``content`` is an object with a subset of the file's members, of which the first and last may
    be partial; members named in ``whole`` are never split. Slices are ordered by ``start``, beginning
    at 0, and a slice that ``continues`` a member contains nothing else. An unreadable slice or file
    has a ``fault`` instead of content.
    """
    file_keys = files.columns
    ranges, rejected, n_bytes = byte_ranges(files, range_bytes)
    outlines = per_location(
        ranges, ["location", "start", "end"], _outline_range, _OUTLINE_SCHEMA
    )
    splits = materialise(_find_split_points(outlines, file_keys), "json-cuts")
    member_keys = ["location", "member_at"]
    members = splits.select(*member_keys).dropna().distinct()
    prefixes = per_location(
        members,
        member_keys,
        partial(_read_member_prefix, whole=whole),
        "opening binary",
    ).drop("fault")
    splits = splits.join(prefixes, member_keys, "left").filter(
        "member_at IS NULL OR opening IS NOT NULL"
    )
    file_window = f"OVER (PARTITION BY {', '.join(file_keys)} ORDER BY start)"
    slices = derive(
        splits,
        end=f"coalesce(lead(start) {file_window} - 1, n_bytes)",
        is_cut=f"lead(start) {file_window} IS NOT NULL",
        left_open=f"lead(opening) {file_window}",
    )
    input_columns = ["location", "start", "end", "opening", "is_cut", "left_open"]
    slices = per_location(
        deal_ranges(slices, n_bytes), input_columns, _read_slice, "content binary"
    )
    return union_by_name(slices, derive(rejected, start="0L")).selectExpr(
        *file_keys, "start", "opening IS NOT NULL AS continues", "content", "fault"
    )
