"""Reference parser that decodes LAS uploads field by field."""

from __future__ import annotations

import math
import struct
from decimal import ROUND_HALF_UP, Decimal

from tests.compare import table

RECORD_BYTES = {0: 20, 1: 28, 2: 26, 3: 34, 6: 30, 7: 36, 8: 38}


class Upload:
    """An uploaded LAS file and its validation status."""

    def __init__(self, row, surveys, is_superseded):
        self.id = row["upload_id"]
        self.path = row["file_path"]
        self.data = row["file_bytes"]
        folder = self.path.rpartition("/")[0]
        self.source = min(
            (s["source_name"] for s in surveys if folder in s["folders"].split()),
            default=None,
        )
        self.verdict = (
            "superseded"
            if is_superseded
            else self._judge() if self.source else "unknown_source"
        )

    def _judge(self):
        if len(self.data) < 227 or self.data[:4] != b"LASF":
            return "not_las"
        year, header_size, self.start, self.format, self.step, self.count = (
            struct.unpack_from("<HHI4xBHI", self.data, 92)
        )
        self.year, self.transform = year or None, struct.unpack_from(
            "<6d", self.data, 131
        )
        if self.format not in RECORD_BYTES:
            return "unsupported"
        has_valid_transform = (
            all(map(math.isfinite, self.transform)) and min(self.transform[:3]) > 0
        )
        if not has_valid_transform or self.step < RECORD_BYTES[self.format]:
            return "bad_header"
        if self.data[24:26] == b"\x01\x04":
            self.count = int.from_bytes(self.data[247:255], "little")
        return (
            "truncated"
            if len(self.data) < max(header_size, self.start + self.count * self.step)
            else "ok"
        )

    def points(self):
        transform = (
            [Decimal(repr(value)) for value in self.transform]
            if self.verdict == "ok"
            else None
        )
        for point_no in range(self.count if transform else 0):
            record_offset = self.start + point_no * self.step
            is_legacy = self.format < 6
            *raw_coords, intensity, return_bits, legacy_class, extended_class = (
                struct.unpack_from("<3iH3B", self.data, record_offset)
            )
            coords_m = (
                value * scale + offset
                for value, scale, offset in zip(raw_coords, transform, transform[3:])
            )
            coords_mm = [
                int((value * 1000).to_integral_value(ROUND_HALF_UP))
                for value in coords_m
            ]
            has_adjusted_gps_time = self.format not in (0, 2) and self.data[6] & 1
            gps_time = (
                struct.unpack_from(
                    "<d", self.data, record_offset + (20 if is_legacy else 22)
                )[0]
                if has_adjusted_gps_time
                else None
            )
            classification, base = (
                (legacy_class % 32, 8) if is_legacy else (extended_class, 16)
            )
            return_fields = return_bits % base, return_bits // base % base
            yield self.id, point_no, self.source, *coords_mm, classification, intensity, *return_fields, gps_time, self.year


def load_uploads(data_dir):
    upload_rows = sorted(
        table(data_dir, "las_uploads"),
        key=lambda row: (row["received_at"], row["upload_id"]),
    )
    latest_by_path = {row["file_path"]: row for row in upload_rows}
    surveys = table(data_dir, "cloud_sources")
    return [
        Upload(row, surveys, latest_by_path[row["file_path"]] is not row)
        for row in upload_rows
    ]
