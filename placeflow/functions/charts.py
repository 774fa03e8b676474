"""Extract bar heights from visitor chart images. Images with the same dimensions are decoded as one array."""

import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from placeflow.functions.workers import apply_arrow_udf

SLOTS = 24
# Inclusive HSV bounds for the bar colour: hue in half degrees, saturation and value from 0 to 255.
BAR_HUE = (90, 179)
BAR_SATURATION = (40, 180)
BAR_VALUE = (40, 255)

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_CHANNELS = {2: 3, 6: 4}
# Flush buffered images once their decompressed size exceeds this limit, regardless of the Arrow batch size.
UNPACKED_BYTES = 16 << 20


def extract_bar_heights(png: Column | str) -> Column:
    """Return 24 bar heights as percentages of chart height (null for missing bars), or null for an unreadable image."""
    return apply_arrow_udf(read_charts, "array<double>", png)


def read_charts(images: pa.Array) -> pa.Array:
    bars = np.full((len(images), SLOTS), np.nan)
    null_mask = np.ones(len(images), bool)
    for batch in _group_by_size(images):
        indices, filters, samples = zip(*batch)
        bars[list(indices)] = _measure_bars(
            _unfilter(np.stack(filters, -1), np.stack(samples, -1))
        )
        null_mask[list(indices)] = False
    offsets = pa.array(np.arange(0, bars.size + 1, SLOTS), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(bars.ravel(), from_pandas=True), mask=pa.array(null_mask)
    )


def _group_by_size(images: pa.Array):
    """Yield batches of (index, scanline filters, filtered samples) grouped by shape, skipping unreadable images."""
    batches, buffered_bytes = defaultdict(list), 0
    for index, image in enumerate(images):
        try:
            filters, samples = _parse_png(image.as_py() or b"")
        except (ValueError, OverflowError, struct.error, zlib.error):
            continue
        batches[samples.shape].append((index, filters, samples))
        buffered_bytes += samples.size
        if buffered_bytes > UNPACKED_BYTES:
            yield from batches.values()
            batches, buffered_bytes = defaultdict(list), 0
    yield from batches.values()


def _parse_png(png: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Parse a complete, non-interlaced 8-bit RGB or RGBA PNG into scanline filter types and filtered RGB samples."""
    if not png.startswith(PNG_SIGNATURE):
        raise ValueError("not a PNG image")
    chunks = defaultdict(bytearray)
    offset = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", png, offset)
        body, checksum = struct.unpack_from(f">{size}sI", png, offset + 8)
        if chunk_type[:1].isupper() and checksum != zlib.crc32(chunk_type + body):
            raise ValueError("damaged chunk")
        chunks[chunk_type] += body
        offset += size + 12
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if (
        not width
        or not height
        or bit_depth != 8
        or colour_type not in PNG_CHANNELS
        or any(methods)
    ):
        raise ValueError("unsupported kind of PNG")
    stride = 1 + width * PNG_CHANNELS[colour_type]
    stream = zlib.decompressobj()
    scanlines = np.frombuffer(
        stream.decompress(chunks[b"IDAT"], height * stride + 1), np.uint8
    ).reshape(height, stride)
    if not stream.eof or scanlines[:, 0].max() > 4:
        raise ValueError("damaged image data")
    return scanlines[:, 0], scanlines[:, 1:].reshape(height, width, -1)[:, :, :3]


def _unfilter(filters: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Reverse the PNG scanline filters on samples with shape (row, column, channel, image).

    Each pixel depends on those to its left and above, so each anti-diagonal is reconstructed across all images at once.
    """
    height, width, num_channels, num_images = samples.shape
    padded = np.zeros((height + 1, width + 1, num_channels, num_images), np.int16)
    padded[1:, 1:] = samples
    pixels = padded.reshape(-1, num_channels, num_images)
    filter_masks = [
        (filters == filter_type)[:, None, :] for filter_type in (1, 2, 3, 4)
    ]
    for diagonal in range(2, height + width + 1):
        top = max(1, diagonal - width)
        bottom = min(height, diagonal - 1)
        start, stop = top * width + diagonal, bottom * width + diagonal + 1
        current, left, up, up_left = (
            pixels[start - offset : stop - offset : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        for mask, prediction in zip(filter_masks, (left, up, (left + up) >> 1, paeth)):
            current += prediction * mask[top - 1 : bottom]
        current &= 255
    return padded[1:, 1:]


def _measure_bars(pixels: np.ndarray) -> np.ndarray:
    """Return bar heights with shape (image, slot), sampled at each slot's centre column. Missing bars are NaN."""
    height, width = pixels.shape[:2]
    slot_centres = (2 * np.arange(SLOTS) + 1) * width // (2 * SLOTS)
    bar_mask = is_bar_colour(
        *np.moveaxis(pixels[:, slot_centres].astype(np.int32), 2, 0)
    )
    per_mille = np.rint(1000 * (height - bar_mask.argmax(0)) / height)
    return np.where(bar_mask.any(0), per_mille / 10, np.nan).T


def is_bar_colour(red: np.ndarray, green: np.ndarray, blue: np.ndarray) -> np.ndarray:
    value = np.maximum(np.maximum(red, green), blue)
    chroma = value - np.minimum(np.minimum(red, green), blue)
    raw_hue = np.select(
        [value == red, value == green],
        [green - blue, blue - red + 2 * chroma],
        red - green + 4 * chroma,
    )
    hue = np.floor(30 * raw_hue / np.maximum(chroma, 1) % 180 + 0.5)
    saturation = np.floor(255 * chroma / np.maximum(value, 1) + 0.5)
    bounds = ((hue, BAR_HUE), (saturation, BAR_SATURATION), (value, BAR_VALUE))
    return np.logical_and.reduce(
        [(low <= channel) & (channel <= high) for channel, (low, high) in bounds]
    )
