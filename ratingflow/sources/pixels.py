"""Decode image file bytes to RGB pixels on the executors.

Pillow is used when installed. Otherwise, a built-in decoder handles non-interlaced 8-bit PNG, and other
images raise `MissingDecoderError`, which makes batch jobs fall back to Spark's image data source.
There is no limit on image size.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

try:
    from PIL import Image, ImageFile
except ImportError:
    Image = ImageFile = None

HAS_PILLOW = Image is not None

Size = tuple[int, int]

# Magic bytes for each image format.
_SIGNATURES = {
    "PNG": rb"\x89PNG\r\n\x1a\n",
    "JPEG": rb"\xff\xd8\xff",
    "GIF": rb"GIF8[79]a",
    "BMP": rb"BM....\0\0\0\0",
    "TIFF": rb"II\*\0|MM\0\*",
    "WebP": rb"RIFF....WEBP",
    "AVIF": rb"....ftypavi[fs]",
}
# Matches JPEG markers with a length field, and the end marker. Excludes stuffed bytes and restart markers.
_JPEG_MARKER = re.compile(rb"\xff[\xc0-\xcf\xd9-\xfe]")
_JPEG_END = b"\xff\xd9"
# Channels per PNG colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOUR_TYPE = 3
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
_STRIP_BYTES = 1 << 24


class UnreadablePictureError(ValueError):
    """The image cannot be decoded. The message is "empty", "cut off", "damaged" or "unknown format"."""


class MissingDecoderError(RuntimeError):
    """No decoder for the format ``kind`` is available in this process. The file itself may be valid."""

    def __init__(self, kind: str, complete: bool):
        super().__init__(f"reading {kind} pictures here needs Pillow on the executors")
        self.kind, self.complete = kind, complete


@dataclass(frozen=True)
class Picture:
    """An image's original size and channel sums, with ``pixels`` as height x width x 3 bytes at the requested size.

    In a truncated PNG, rows after the first ``rows_read`` are black. Other decoders pad missing data
    without reporting how much, so for them ``rows_read`` is the full height.
    """

    height: int
    width: int
    sums: np.ndarray
    pixels: np.ndarray
    rows_read: int
    complete: bool

    @classmethod
    def of(
        cls,
        strips: Iterable[np.ndarray],
        shape: Size,
        size: Size | None,
        complete: bool,
    ) -> Picture:
        """Build an image one strip of rows at a time, resizing by nearest-neighbour sampling at pixel centres."""
        row_indices, col_indices = (
            (2 * np.arange(dst) + 1) * src // (2 * dst)
            for src, dst in zip(shape, size or shape)
        )
        pixels = np.zeros((len(row_indices), len(col_indices), 3), np.uint8)
        sums = np.zeros(3, np.int64)
        rows_read = 0
        for strip in strips:
            colours = strip[..., : 3 if strip.shape[2] >= 3 else 1]
            target_rows = slice(
                *np.searchsorted(row_indices, [rows_read, rows_read + len(strip)])
            )
            pixels[target_rows] = colours[row_indices[target_rows] - rows_read][
                :, col_indices
            ]
            sums += colours.sum(axis=0, dtype=np.int64).sum(axis=0)
            rows_read += len(strip)
        return cls(*shape, sums, pixels, rows_read, complete)


def decode(
    content: bytes, allow_truncated: bool = False, size: Size | None = None
) -> Picture:
    """Decode an image to RGB, expanding greyscale and palette values and dropping alpha."""
    if not content:
        raise UnreadablePictureError("empty")
    kind = next(
        (
            name
            for name, signature in _SIGNATURES.items()
            if re.match(signature, content, re.DOTALL)
        ),
        None,
    )
    chunks, complete = (
        _parse_png_chunks(content)
        if kind == "PNG"
        else ({}, kind != "JPEG" or _has_jpeg_end_marker(content))
    )
    if not complete and not allow_truncated:
        raise UnreadablePictureError("cut off")
    if HAS_PILLOW and (complete or kind != "PNG"):
        return _decode_with_pillow(content, complete, size)
    if kind is None:
        raise UnreadablePictureError("unknown format")
    if kind != "PNG":
        raise MissingDecoderError(kind, complete)
    try:
        width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
            ">IIBBBBB", chunks[b"IHDR"]
        )
        if bit_depth == 8 and not interlaced:
            picture = Picture.of(
                _iter_png_strips(chunks, width, height, colour_type),
                (height, width),
                size,
                complete,
            )
            if picture.rows_read == 0 or (complete and picture.rows_read < height):
                raise ValueError("too little pixel data")
            return picture
        if not HAS_PILLOW:
            raise MissingDecoderError(
                (
                    "16-bit grey PNG"
                    if bit_depth == 16 and _CHANNELS[colour_type] < 3
                    else kind
                ),
                complete,
            )
    except (LookupError, ValueError, struct.error, zlib.error) as error:
        raise UnreadablePictureError("damaged" if complete else "cut off") from error
    return _decode_with_pillow(content, complete, size)


def _decode_with_pillow(content: bytes, complete: bool, size: Size | None) -> Picture:
    Image.MAX_IMAGE_PIXELS, ImageFile.LOAD_TRUNCATED_IMAGES = None, not complete
    try:
        with Image.open(io.BytesIO(content)) as image:
            is_16bit_grey = image.mode.startswith("I")
            samples = (
                (np.asarray(image)[..., None] >> 8)
                if is_16bit_grey
                else np.asarray(image.convert("RGB"))
            )
            return Picture.of([samples], samples.shape[:2], size, complete)
    except Image.UnidentifiedImageError as error:
        raise UnreadablePictureError(
            "unknown format" if complete else "cut off"
        ) from error
    except (OSError, SyntaxError, ValueError) as error:
        raise UnreadablePictureError("damaged" if complete else "cut off") from error


def _has_jpeg_end_marker(content: bytes) -> bool:
    """Check for the end-of-image marker, skipping segment payloads because embedded thumbnails have their own."""
    offset = 0
    while (marker := _JPEG_MARKER.search(content, offset)) and marker[0] != _JPEG_END:
        offset = marker.end() + int.from_bytes(content[marker.end() : marker.end() + 2])
    return marker is not None


def _parse_png_chunks(content: bytes) -> tuple[dict[bytes, bytearray], bool]:
    """Return the concatenated data for each chunk type, and whether a complete IEND chunk was found."""
    chunks: dict[bytes, bytearray] = {}
    offset = 8
    while offset + 8 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        chunks.setdefault(chunk_type, bytearray()).extend(content[offset + 8 : end])
        if end + 4 > len(content):
            break
        if zlib.crc32(content[offset + 4 : end]) != int.from_bytes(
            content[end : end + 4], "big"
        ):
            raise UnreadablePictureError("damaged")
        if chunk_type == b"IEND":
            return chunks, True
        offset = end + 4
    return chunks, False


def _iter_png_strips(
    chunks: dict[bytes, bytearray], width: int, height: int, colour_type: int
) -> Iterator[np.ndarray]:
    """Decompress and unfilter all complete scanlines, yielding them in strips of bounded size."""
    decompressor = zlib.decompressobj()
    compressed = chunks[b"IDAT"]
    stride = 1 + width * _CHANNELS[colour_type]
    prev_row = np.uint8(0)
    while width and height:
        raw = decompressor.decompress(
            compressed, min(height, _STRIP_BYTES // stride + 1) * stride
        )
        if len(raw) < stride:
            return
        scanlines = np.frombuffer(raw, np.uint8, len(raw) // stride * stride).reshape(
            -1, stride
        )
        rows = _unfilter_scanlines(
            scanlines[:, 0],
            scanlines[:, 1:].reshape(len(scanlines), width, -1).copy(),
            prev_row,
        )
        yield (
            np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[rows[..., 0]]
            if colour_type == _PALETTE_COLOUR_TYPE
            else rows
        )
        compressed = decompressor.unconsumed_tail
        prev_row = rows[-1]
        height = height - len(rows)


def _unfilter_scanlines(
    filters: np.ndarray, rows: np.ndarray, prev_row: np.ndarray
) -> np.ndarray:
    if (filters >= _AVERAGE).any():
        return _unfilter_by_diagonals(filters, rows, prev_row)
    rows[filters == _SUB] = rows[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for y in np.flatnonzero(filters == _UP).tolist():
        rows[y] += rows[y - 1] if y else prev_row
    return rows


def _unfilter_by_diagonals(
    filters: np.ndarray, rows: np.ndarray, prev_row: np.ndarray
) -> np.ndarray:
    """Unfilter a whole anti-diagonal at once, since each pixel depends only on those to its left and above."""
    height, width, channels = rows.shape
    padded = np.zeros((height + 1, width + 1, channels), np.int16)
    padded[0, 1:], padded[1:, 1:] = prev_row, rows
    flat = padded.reshape(-1, channels)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        diagonal_slice = slice(
            diagonal + top * width, diagonal + (bottom - 1) * width + 1, width
        )
        up_left, up, left, current = (
            flat[offset:][diagonal_slice] for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        current[:] = (
            current
            + filters[top:bottom, None].choose((0, left, up, (left + up) >> 1, paeth))
            & 0xFF
        )
    return padded[1:, 1:].astype(np.uint8)
