"""Byte-by-byte reference PNG encoder and decoder for validating the vectorised decoder."""

import colorsys
import struct
import zlib
from fractions import Fraction

BAR, GREY = (110, 150, 240), (235, 235, 235)


def _predict_png_byte(filter_type: int, left: int, up: int, upper_left: int) -> int:
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def _encode_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode(pixels: list[list[tuple]], depth: int = 8, interlace: int = 0) -> bytes:
    """Encode pixels as a PNG, cycling through the five scanline filters and writing two IDAT chunks."""
    channels = len(pixels[0][0])
    filtered = bytearray()
    prev_line = [0] * (channels * (len(pixels[0]) + 1))
    for y, row in enumerate(pixels):
        line = [0] * channels + [value for pixel in row for value in pixel]
        filtered.append(y % 5)
        for i in range(channels, len(line)):
            filtered.append(
                (
                    line[i]
                    - _predict_png_byte(
                        y % 5, line[i - channels], prev_line[i], prev_line[i - channels]
                    )
                )
                % 256
            )
        prev_line = line
    header = struct.pack(
        ">IIBBBBB",
        len(pixels[0]),
        len(pixels),
        depth,
        2 if channels == 3 else 6,
        0,
        0,
        interlace,
    )
    compressed = zlib.compress(filtered)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", compressed[:9]),
        (b"IDAT", compressed[9:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        _encode_png_chunk(*chunk) for chunk in chunks
    )


def render_bar_chart(bar_heights: list[int], height: int = 10) -> bytes:
    """Render a PNG bar chart in which each bar is two pixels wide."""
    return encode(
        [
            [BAR if height - y <= bar_heights[x // 2] else GREY for x in range(48)]
            for y in range(height)
        ]
    )


def decode(png: bytes | None) -> list[list[tuple]] | None:
    if not png or not png.endswith(_encode_png_chunk(b"IEND", b"")):
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", png[16:26])
    compressed, pos = b"", 8
    while pos < len(png):
        chunk_size = int.from_bytes(png[pos : pos + 4])
        compressed += (
            png[pos + 8 : pos + 8 + chunk_size]
            if png[pos + 4 : pos + 8] == b"IDAT"
            else b""
        )
        pos += chunk_size + 12
    channels = 3 if colour_type == 2 else 4
    filtered = iter(zlib.decompress(compressed))
    pixels = []
    prev_line = [0] * (channels * (width + 1))
    for _ in range(height):
        filter_type, line = next(filtered), [0] * channels
        for pos in range(channels, len(prev_line)):
            line.append(
                (
                    next(filtered)
                    + _predict_png_byte(
                        filter_type,
                        line[pos - channels],
                        prev_line[pos],
                        prev_line[pos - channels],
                    )
                )
                % 256
            )
        pixels.append(
            [tuple(line[pos : pos + 3]) for pos in range(channels, len(line), channels)]
        )
        prev_line = line
    return pixels


def is_bar_pixel(pixel: tuple) -> bool:
    hue, saturation, value = colorsys.rgb_to_hsv(*pixel[:3])
    return (
        90 <= round(hue * 180 + 1e-9) <= 179
        and 40 <= round(saturation * 255 + 1e-9) <= 180
        and value >= 40
    )


def bars(pixels: list[list[tuple]]) -> list[float | None]:
    height, width = len(pixels), len(pixels[0])
    bar_centres = [int((bar_index + 0.5) * width / 24) for bar_index in range(24)]
    bar_tops = [
        next((y for y in range(height) if is_bar_pixel(pixels[y][x])), None)
        for x in bar_centres
    ]
    return [
        None if top is None else float(round(Fraction(100 * (height - top), height), 1))
        for top in bar_tops
    ]
