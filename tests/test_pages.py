import random
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa

from placeflow.functions import charts
from placeflow.plans import pages
from tests import pictures
from tests.support import assert_same_rows, frame, collect_rows, values


def _make_counter_html(title: str, count: str) -> str:
    return f'<span class="info_tit">{title}</span><span class="info_num">{count}</span>'


# Synthetic HTML pages, some deliberately malformed, with the expected rating, review count, blog count and image URL.
PAGES = [
    (None, "0.0", 0, 0, None),
    (
        "<span class='big num_star'>\n<b>4.25</b>&nbsp;</span><span class=num_star>1</span>",
        "4.3",
        0,
        0,
        None,
    ),
    (
        '<span class="num_star_max">5</span><SPAN CLASS="num_star"><span>&#51;</span>.5</SPAN>',
        "3.5",
        0,
        0,
        None,
    ),
    (
        '<!-- <span class="num_star">1</span> --><script>"<span class=num_star>2</span>"</script>',
        "0.0",
        0,
        0,
        None,
    ),
    (
        f'<![odd]>&#{"9" * 5000};<span class="num_star">&#{"0" * 5000}52;</span><![',
        "4.0",
        0,
        0,
        None,
    ),
    ('<li><span class="num_star">2<script>9</script></li>7', "2.0", 0, 0, None),
    (
        '<p title="<span class=num_star>">1</p><span class="num_star">99.95</span>',
        None,
        0,
        0,
        None,
    ),
    (
        '<span class="num_star"></span>'
        + _make_counter_html("후기", "999+")
        + _make_counter_html("블로그", "9" * 19),
        None,
        None,
        None,
        None,
    ),
    (
        _make_counter_html("사진", "5")
        + _make_counter_html(" 블로그", "1,234")
        + _make_counter_html("블로그", "8"),
        "0.0",
        0,
        1234,
        None,
    ),
    (
        '<span class="info_tit">후기</span>' + _make_counter_html("블로그", "6"),
        "0.0",
        6,
        0,
        None,
    ),
    (
        '<img src="http://a"><div class="x inner_board"><div><img src="data:x" data-src="http://b"><img src></div>'
        '<img src="https://c?w=1&amp;h=2"/><img src="http://d"></div>',
        *("0.0", 0, 0, "https://c?w=1&h=2"),
    ),
    (
        '<div class="inner_board"></div><div class="inner_board"><img src="http://a"></div>',
        "0.0",
        0,
        0,
        None,
    ),
]


def test_page_fields_are_parsed_from_html(spark):
    fetches = [
        {"fetch_id": fetch_id, "id": 1, "html": page[0]}
        for fetch_id, page in enumerate(PAGES)
    ]
    fields = pages.page_fields(
        frame(
            spark,
            "place_pages",
            [*fetches, {"fetch_id": -1, "id": 1, "fetch_error": ""}],
        )
    )
    expected = [
        (fetch_id, rating and Decimal(rating), *rest)
        for fetch_id, (_, rating, *rest) in enumerate(PAGES)
    ]
    assert (
        values(fields, "fetch_id", "rating", "review_count", "blog_count", "img_url")
        == expected
    )


def test_bars_in_noisy_images_match_per_pixel_reference(monkeypatch):
    monkeypatch.setattr(charts, "UNPACKED_BYTES", 20_000)
    rng = random.Random(1)
    images = [
        [
            [tuple(rng.randrange(256) for _ in range(channels)) for _ in range(width)]
            for _ in range(height)
        ]
        for width, height, channels in [
            (1, 1, 3),
            (1, 9, 4),
            (5, 80, 3),
            (77, 32, 4),
            (77, 32, 3),
            (100, 1, 3),
        ]
        * 3
    ]
    actual = charts.read_charts(pa.array([pictures.encode(image) for image in images]))
    assert actual.to_pylist() == [pictures.bars(image) for image in images]


def test_bar_colour_matches_standard_conversion():
    colours = np.random.default_rng(0).integers(0, 256, (50_000, 3))
    assert charts.is_bar_colour(*colours.T).tolist() == [
        pictures.is_bar_pixel(colour) for colour in colours.tolist()
    ]


def test_corrupt_and_unsupported_images_return_null():
    # Synthetic test images, deliberately corrupted.
    valid_png = pictures.render_bar_chart([3] * 24)
    pixels = [[pictures.BAR] * 4] * 4
    bit_flipped = valid_png[:45] + bytes([valid_png[45] ^ 1]) + valid_png[46:]
    truncated = [valid_png[:length] for length in range(len(valid_png))]
    invalid_images = [
        None,
        b"GIF89a",
        bit_flipped,
        pictures.encode(pixels, depth=16),
        pictures.encode(pixels, interlace=1),
        *truncated,
    ]
    assert charts.read_charts(pa.array([*invalid_images, valid_png])).to_pylist() == [
        None
    ] * len(invalid_images) + [[30.0] * 24]


def test_gap_filling_matches_linear_interpolation(spark):
    rng = random.Random(2)
    days = [[0] * 24, [0] * 23 + [4], [5] * 24] + [
        [rng.choice([0, 0, 1, 7, 10]) for _ in range(24)] for _ in range(9)
    ]
    fetches = [
        {"fetch_id": fetch_id, "id": 1, "chart_png": pictures.render_bar_chart(heights)}
        for fetch_id, heights in enumerate(days)
    ]
    expected = []
    for fetch_id, heights in enumerate(days):
        known_hours = np.flatnonzero(heights)
        profile = (
            np.interp(
                range(24), known_hours, np.take(heights, known_hours) * 10
            ).tolist()
            if len(known_hours)
            else [None] * 24
        )
        expected.append(
            {
                "fetch_id": fetch_id,
                "id": 1,
                "hourly_visit": profile,
                "known_slots": len(known_hours),
            }
        )
    assert_same_rows(
        pages.build_visit_profiles(frame(spark, "place_pages", fetches)), expected
    )


def test_place_details_use_first_usable_fetch(spark):
    valid_fetch = {
        "html": '<span class="num_star">4</span>',
        "chart_png": pictures.render_bar_chart([1] * 24),
    }
    attempts_by_place = {
        1: [valid_fetch | {"chart_png": b""}, valid_fetch, valid_fetch],
        2: [valid_fetch | {"fetch_error": "timed out"}, valid_fetch],
        3: [valid_fetch | {"chart_png": None}],
    }
    fetches = [
        {
            "fetch_id": 10 * place_id + attempt_no,
            "id": place_id,
            "crawl_date": date(2025, 2, 17),
            **fetch,
        }
        for place_id, attempts in attempts_by_place.items()
        for attempt_no, fetch in enumerate(attempts)
    ]
    details = collect_rows(
        pages.place_details(frame(spark, "place_pages", fetches[::-1]))
        .drop("crawl_date")
        .orderBy("id")
    )
    assert [tuple(row.values()) for row in details] == [
        (1, 11, False, 4, 0, 0, [10.0] * 24, None),
        (2, 20, True, 0, 0, 0, [0.0] * 24, "None"),
    ]


def test_every_fetch_has_one_outcome(spark):
    images = [
        None,
        b"",
        pictures.render_bar_chart([0] * 24),
        pictures.render_bar_chart([2] * 24),
        pictures.render_bar_chart([0, 3] * 12),
    ]
    fetches = [{"chart_png": image} for image in images] + [
        {"chart_png": images[-1], "fetch_error": "timed out"}
    ]
    assert values(
        pages.count_fetch_outcomes(frame(spark, "place_pages", fetches)),
        "outcome",
        "fetch_error",
        "fetches",
    ) == [
        ("failed", "timed out", 1),
        ("no_bars", None, 1),
        ("no_chart", None, 1),
        ("read", None, 2),
        ("unreadable_chart", None, 1),
    ]
