"""Byte-by-byte reference PNG encoder and decoder, used to verify the library's vectorised implementation."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def encode(
    samples: np.ndarray, colour_type: int, palette: np.ndarray | None = None
) -> bytes:
    """Encode a PNG, cycling through the five scanline filters and splitting the data into two IDAT chunks."""
    height, width, channels = samples.shape
    rows = samples.reshape(height, -1).tolist()
    raw = bytearray()
    for y, row in enumerate(rows):
        prev_row = rows[y - 1] if y else [0] * len(row)
        filter_type = (y + width) % 5
        raw += bytes(
            [filter_type]
            + [
                (row[x] - _predict_byte(filter_type, row, prev_row, x, channels)) % 256
                for x in range(len(row))
            ]
        )
    return build_png(zlib.compress(bytes(raw)), width, height, colour_type, palette)


def build_png(
    data: bytes,
    width: int,
    height: int,
    colour_type: int,
    palette: np.ndarray | None = None,
    depth: int = 8,
) -> bytes:
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, 0))
    ]
    chunks += [(b"PLTE", palette.tobytes())] if colour_type == 3 else []
    chunks += [(b"IDAT", data[:7]), (b"IDAT", data[7:]), (b"IEND", b"")]
    return SIGNATURE + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks
    )


def make_random_picture(
    rng: np.random.Generator, colour_type: int | None = None
) -> bytes:
    colour_type = (
        int(rng.choice(list(CHANNELS))) if colour_type is None else colour_type
    )
    samples = rng.integers(
        0, 256, (*rng.integers(1, 45, 2), CHANNELS[colour_type]), dtype=np.uint8
    )
    return encode(samples, colour_type, rng.integers(0, 256, (256, 3), dtype=np.uint8))


def decode(content: bytes) -> np.ndarray | None:
    """Return the RGB pixels, or None if the content is not a complete PNG."""
    if not (content.startswith(SIGNATURE) and content.endswith(b"IEND\xaeB`\x82")):
        return None
    chunks, offset = {}, 8
    while offset < len(content):
        length, type_code = struct.unpack_from(">I4s", content, offset)
        chunks[type_code] = (
            chunks.get(type_code, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = CHANNELS[colour_type]
    raw = iter(zlib.decompress(chunks[b"IDAT"]))
    rows = [[0] * (width * channels)]
    for _ in range(height):
        type_code, row = next(raw), []
        for x in range(width * channels):
            row.append(
                (next(raw) + _predict_byte(type_code, row, rows[-1], x, channels)) % 256
            )
        rows.append(row)
    samples = np.array(rows[1:]).reshape(height, width, channels)
    if colour_type == 3:
        return np.array(list(chunks[b"PLTE"])).reshape(-1, 3)[samples[..., 0]]
    return samples[..., [0, 1, 2] if channels >= 3 else [0, 0, 0]]


def _predict_byte(
    filter_type: int, row: list[int], prev_row: list[int], x: int, channels: int
) -> int:
    left, upper_left = (
        (row[x - channels], prev_row[x - channels]) if x >= channels else (0, 0)
    )
    if filter_type == 4:
        return min(
            (left, prev_row[x], upper_left),
            key=lambda value: abs(left + prev_row[x] - upper_left - value),
        )
    return (0, left, prev_row[x], (left + prev_row[x]) // 2)[filter_type]
