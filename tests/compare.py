"""Helpers for loading tables and DataFrames as Python rows and comparing them."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df):
    return df.toArrow().to_pylist()


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _normalize_row(row):
    values = row.values() if isinstance(row, dict) else row
    values = (value.item() if hasattr(value, "item") else value for value in values)
    return tuple(
        v.astimezone(dt.UTC) if isinstance(v, dt.datetime) else v for v in values
    )


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return (
            math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
            or actual != actual != expected
        )
    return actual == expected


def assert_rows_equal(actual, expected, key=1, tolerance=1e-6):
    """Assert that a result matches tuples given in its column order; the first ``key`` columns identify a row."""
    actual = actual if isinstance(actual, list) else rows(actual)
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, side), key=lambda r: repr(r[:key]))
        for side in (actual, expected)
    )
    assert [row[:key] for row in actual_rows] == [row[:key] for row in expected_rows]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        mismatches = [
            (a, b)
            for a, b in zip(actual_row, expected_row)
            if not _values_match(a, b, tolerance)
        ]
        assert not mismatches, f"row {actual_row[:key]}: (found, wanted) = {mismatches}"


def collect_with_parsed_json(df, *columns):
    """Collect the rows of ``df``, parsing the given columns as JSON."""
    return [
        row | {name: row[name] and json.loads(row[name]) for name in columns}
        for row in rows(df)
    ]


def parse_wkt(text):
    """Parse WKT into nested rings of millimetre coordinate tuples, dropping each ring's closing vertex."""

    def convert_rings(nested):
        if isinstance(nested[0], list):
            return [convert_rings(part) for part in nested]
        assert nested[0] == nested[-1]
        return [
            tuple(round(float(n) * 1000) for n in position.split())
            for position in nested[:-1]
        ]

    quoted = re.sub(r"[^(),]+", r'"\g<0>"', text[text.index("(") :])
    return convert_rings(json.loads(quoted.replace("(", "[").replace(")", "]")))
