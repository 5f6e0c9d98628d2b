"""Structural scanning of JSON text chunks without parsing them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_QUOTE, _COMMA = ord('"'), ord(",")
_WHITE_SPACE = b" \t\r\n"
_BYTES = np.arange(256)
_DEPTH_DELTA = np.isin(_BYTES, list(b"[{")).astype(np.int8) - np.isin(
    _BYTES, list(b"]}")
)
_IS_STRUCTURAL = np.isin(_BYTES, list(b'[]{},"'))
_IS_WHITE_SPACE = np.isin(_BYTES, list(_WHITE_SPACE))


def _mask_escapes(text: bytes, escaped: bool) -> bytes:
    """Mask escaped backslashes and quotes with underscores. If ``escaped`` is set, also mask the first byte."""
    return (
        (b"_" + text[1:] if escaped and text else text)
        .replace(b"\\\\", b"__")
        .replace(b'\\"', b"__")
    )


def summarise_chunk(text: bytes, escaped: bool, offset: int) -> dict:
    """Summarise how the chunk at ``offset`` changes the parser state, without reading the preceding text.

    ``flips`` is true if the chunk toggles the in-string state. ``readings`` has one entry per initial state:
    outside a string, then inside. Each holds the net change in nesting depth (``rise``) and the ``first`` and
    ``last`` offsets of the ``commas`` at their two shallowest depths. Depths are relative to the chunk start.
    """
    data = np.frombuffer(_mask_escapes(text, escaped), np.uint8)
    positions = np.flatnonzero(_IS_STRUCTURAL[data])
    tokens, summaries = data[positions], []
    quote_parity = np.logical_xor.accumulate(tokens == _QUOTE)
    for outside_string in (~quote_parity, quote_parity):
        depths = np.cumulative_sum(
            _DEPTH_DELTA[tokens] * outside_string, dtype=np.int32, include_initial=True
        )
        is_comma = outside_string & (tokens == _COMMA)
        commas = []
        comma_pos = offset + positions[is_comma]
        comma_depths = depths[1:][is_comma]
        while len(comma_pos) and len(commas) < 2:
            is_min = comma_depths == comma_depths.min()
            commas.append(
                {
                    "depth": comma_depths.min(),
                    "first": comma_pos[is_min][0],
                    "last": comma_pos[is_min][-1],
                }
            )
            comma_pos = comma_pos[~is_min]
            comma_depths = comma_depths[~is_min]
        summaries.append({"rise": depths[-1], "commas": commas})
    return {"flips": bool(quote_parity[-1:].any()), "readings": summaries}


def collapse_whitespace(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Collapse each chunk's whitespace runs between tokens to one byte. The input must start outside a string."""
    in_string = escaped = False
    for chunk in chunks:
        if not in_string and not chunk.translate(None, _WHITE_SPACE):
            yield chunk[:1]
            continue
        masked = _mask_escapes(chunk, escaped)
        data = np.frombuffer(masked, np.uint8)
        is_quoted = np.logical_xor.accumulate(data == _QUOTE) ^ in_string
        is_whitespace = _IS_WHITE_SPACE[data] & ~is_quoted
        yield np.frombuffer(chunk, np.uint8)[
            np.append(True, ~(is_whitespace[1:] & is_whitespace[:-1]))
        ].tobytes()
        in_string = is_quoted[-1]
        escaped = masked.endswith(b"\\")
