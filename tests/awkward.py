"""Small input tables with nulls, duplicates, ties, boundary values and one skewed key each.

All data is synthetic, including the deliberately malformed JSON and CSV records.
"""

import json
import random
from datetime import date, timedelta

from tests.support import MONDAY, at

SKEWED_PLACE_ID = 5_000_000_000
PLACE_IDS = [SKEWED_PLACE_ID + i for i in range(40)]
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"

NAMES = [
    None,
    "",
    " ",
    "국밥집",
    "Café",
    "CAFE\N{COMBINING ACUTE ACCENT} ",
    'say "hi", ok',
    "a\\",
    "None",
    "가" * 20,
]
CATEGORIES = [
    None,
    "",
    "food",
    "food >",
    "food>soup",
    "food > soup > beef",
    "food > > grill ",
    f"food >{WIDE_SPACE}grill\t> pork{HARD_SPACE}",
    "food > noodles",
    "food > unseen > " + "x" * 60,
]
ADDRESSES = [
    None,
    "",
    "North",
    "North Hill 1",
    "South Hill 2 b",
    " North Hill",
    "North  Bay",
    WIDE_SPACE,
]
PHONES = [None, "", "000-1", "(000) 1", "none", "000-2"]
RATINGS = [None, 0, 0.4, 3.5, 3.9, 4.0, 5.0, 5.1, -1.0, 99.9]
POINTS = [
    (None, 1),
    (0, 0),
    (37.5, 127),
    (0, 5),
    (-0.001, -0.001),
    (180, 90),
    (179.9995, 0),
    (-179.9995, 0),
]
SCORES = [None, 0.5, 0.5, 0.25, -0.125, 0.333333, 9.999999]
STATES = [
    "success",
    "success",
    "failed",
    "failed",
    "running",
    "upstream_failed",
    "Failed",
    None,
]
NOW = at("2025-02-17 03:00")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "districts": [
            {"district_id": -index, "district": name}
            for index, name in enumerate(["a", "b ", "a", ""])
        ],
        "search_words": [
            {"word_no": 7, "word": "soup"},
            {"word_no": -1, "word": "grill"},
        ],
        "search_pages": [
            _random_search_page(rng, row_id) for row_id in rng.sample(range(1000), 90)
        ],
        "day_file_lines": _random_day_file_lines(rng),
        "place_raw": _add_duplicates(
            rng,
            [
                _random_crawl_record(rng, row_id)
                for row_id in rng.sample(range(1000), 220)
            ],
        ),
        "waiting_readings": _add_duplicates(
            rng,
            [_random_reading(rng, row_id) for row_id in rng.sample(range(9000), 900)],
        ),
        "app_places": [
            _random_app_place(rng, place_id)
            for place_id in range(SKEWED_PLACE_ID - 40, SKEWED_PLACE_ID + 30)
        ],
        "model_columns": _make_model_columns(),
        "model_centroids": _random_model_centroids(rng),
        "job_runs": [
            {
                "run_id": row_id,
                **_random_dag_run(rng),
                "logical_date": _random_timestamp(rng),
            }
            for row_id in range(200)
        ],
        "task_runs": [_random_task_instance(rng, row_id) for row_id in range(400)],
        "map_searches": _add_duplicates(
            rng,
            [
                _random_map_search(rng, row_id)
                for row_id in rng.sample(range(9000), 500)
            ],
        ),
        "service_answers": [
            _random_service_response(rng, row_id)
            for row_id in rng.sample(range(9000), 260)
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=10) + rows[:1] * 20


def _random_place_id(rng: random.Random, candidate_ids: list[int]) -> int:
    return SKEWED_PLACE_ID if rng.random() < 0.35 else rng.choice(candidate_ids)


def _random_point(rng: random.Random) -> dict:
    nearby_point = round(127 + rng.randrange(8) / 1000, 3), round(
        37.5 + rng.randrange(8) / 1000, 3
    )
    return dict(zip("xy", rng.choice(POINTS) if rng.random() < 0.3 else nearby_point))


def _random_profile(rng: random.Random) -> str | None:
    hourly_values = [str(rng.randrange(1000) / 10) for _ in range(24)]
    if rng.random() < 0.3:
        edge_cases = [
            "NaN",
            "nan",
            "null",
            "-1.9",
            "32767.9",
            "32768",
            "-32768.5",
            "1e2",
            '"5"',
            "true",
            "01",
            "[1]",
            "1,2",
        ]
        hourly_values[rng.choice([0, 12, 23])] = rng.choice(edge_cases)
    text = f"[{', '.join(hourly_values)}]"
    return (
        text
        if rng.random() < 0.8
        else rng.choice([None, "", "[]", "5", text[:-1], f"{text}x", f" {text}\n"])
    )


def _random_crawl_record(rng: random.Random, record_id: int) -> dict:
    week = rng.randrange(6)
    return {
        "record_id": record_id,
        "id": _random_place_id(rng, PLACE_IDS[:36]),
        "place_name": rng.choice([*NAMES, "two\nlines", "two\r\nlines"]),
        "category_name": rng.choice(CATEGORIES),
        "category_group_code": rng.choice(["FD6", "null", None]),
        "address_name": rng.choice(ADDRESSES),
        "phone": rng.choice(PHONES),
        **_random_point(rng),
        "rating": rng.choice(RATINGS),
        "review_count": rng.choice([None, -1, 0, 3, 50, 700, 12_000, 2**63 - 1]),
        "blog_count": rng.choice([0, 1, 9, 40]),
        "hourly_visit": _random_profile(rng),
        "img_url": rng.choice([None, "None", "http://photos.example/" + "p" * 500]),
        "update_time": MONDAY + timedelta(weeks=week),
        "loaded_at": at("2025-01-05 19:00", weeks=week + rng.choice([0, 0, 0, 1, 3])),
        **(
            {}
            if record_id % 4
            else dict.fromkeys(
                ["place_name", "category_name", "address_name", "phone", "rating"]
            )
        ),
    }


def _random_reading(rng: random.Random, reading_id: int) -> dict:
    # Generate timestamps around local midnight on the history run dates.
    midnight = rng.choice(["2025-01-19 15:00", "2025-02-02 15:00", "2025-02-16 15:00"])
    calculated_at = at(
        midnight,
        minutes=30 * rng.randrange(-6, 12),
        microseconds=rng.choice([0, 0, 0, -1, 120_000]),
    )
    return {
        "reading_id": reading_id,
        "id": _random_place_id(rng, PLACE_IDS[8:]),
        "current_visitors": rng.choice([None, 0.9999, 1, 12.5]),
        "waiting": rng.choice([None, -1, 0, 2, 2, 2, 5, 2**31 - 1]),
        **{
            name: rng.choice([*SCORES, 10])
            for name in ("rec_quality", "rec_balanced", "rec_convenience")
        },
        "calculation_timestamp": calculated_at,
        "loaded_at": calculated_at + timedelta(days=rng.choice([0, 0, 0, 0, 2, 20])),
    }


def _random_app_place(rng: random.Random, place_id: int) -> dict:
    return {
        "restaurant_id": place_id,
        "name": rng.choice(NAMES),
        "region": rng.choice(["North", "North", "North", "South", "", None]),
        "city": rng.choice(["Hill", "Hill", "Hill", "", None]),
        "category": rng.choice(["beef", "", None]),
        **_random_point(rng),
        "waiting": rng.choice([None, -1, 0, 1, 2, 5]),
        "rating": rng.choice(RATINGS),
        **{
            name: rng.choice([*SCORES, "9.87654321012345"])
            for name in ("rec_quality", "rec_balanced")
        },
        "rec_convenience": rng.choice(SCORES),
        "cluster": rng.choice([None, 0, 0, 0, 1]),
    }


def _make_model_columns() -> list[dict]:
    names = [
        "id",
        "quality_score",
        "category_soup",
        "lunch",
        "base_population",
        "category_grill",
        "category_",
        "gone",
    ]
    return [
        {
            "column_name": name,
            "column_no": index // 2,
            "center": 0.25 * index,
            "spread": [0.0, 30.0][index % 2],
        }
        for index, name in enumerate(names)
    ]


def _random_model_centroids(rng: random.Random) -> list[dict]:
    names = [column["column_name"] for column in _make_model_columns()] + [
        "not a column"
    ]
    centroids = {
        cluster: {name: rng.uniform(-3, 8) for name in rng.sample(names, 7)}
        for cluster in (4, 2, 7)
    }
    return [
        {"cluster": cluster, "column_name": name, "coordinate": coordinate}
        for cluster, centroid in (centroids | {9: centroids[2]}).items()
        for name, coordinate in centroid.items()
    ]


def _random_search_page(rng: random.Random, request_id: int) -> dict:
    documents = [
        {
            "id": rng.choice(
                [str(_random_place_id(rng, PLACE_IDS))] * 8
                + [None, "", "ad-1", "007", "9" * 19, "12\n"]
            ),
            "category_group_code": rng.choice(
                ["FD6", "FD6", "FD6", "fd6", "CE7", None]
            ),
            rng.choice(["place_name", "phone", "x"]): rng.choice(NAMES),
            "badges": [{"id": "1"}],
        }
        for _ in range(rng.randrange(1, 4))
    ]
    meta = rng.choice(
        [{"meta": {"is_end": False}}] * 4
        + [{"meta": {"is_end": True}}, {"meta": "none"}, {}]
    )
    body = json.dumps({"documents": documents, **meta}, ensure_ascii=rng.random() < 0.5)
    edge_cases = [
        None,
        "",
        "[]",
        '{"documents": []}',
        '{"documents": {}}',
        body[:-1],
        f"{body}}}",
        body.replace('"', "'"),
    ]
    query = rng.choice(
        ["a soup", "a soup", "a soup", "a grill", "b  soup", " soup", "unplanned"]
    )
    return {
        "request_id": request_id,
        "crawl_date": date(2025, 2, rng.choice([15, 16, 17, 17, 17])),
        "query": query,
        "page": rng.randrange(1, 12 if query == "a soup" else 4),
        "fetched_at": at("2025-02-16 00:00", minutes=rng.randrange(5)),
        "body": body if rng.random() < 0.75 else rng.choice(edge_cases),
    }


def _random_map_search(rng: random.Random, search_id: int) -> dict:
    return {
        "search_id": search_id,
        "user_id": 1 if rng.random() < 0.4 else rng.choice([None, *range(2, 20)]),
        "searched_at": at(
            "2025-01-06 00:00",
            minutes=30 * rng.randrange(150),
            microseconds=rng.randrange(2),
        ),
        "restaurant_id": (
            None if rng.random() < 0.2 else _random_place_id(rng, PLACE_IDS)
        ),
    }


def _random_service_response(rng: random.Random, response_id: int) -> dict:
    search_page = _random_search_page(rng, response_id)
    is_search = rng.random() < 0.6
    return {
        "answer_id": response_id,
        "kind": "search" if is_search else "place",
        "request": search_page["query"] if is_search else str(rng.choice(PLACE_IDS)),
        "page": search_page["page"] if is_search else 1,
        "attempt": rng.randint(1, 3),
        "delay_ms": rng.choice([5, 5, 5, 10_000, 10_001, None]),
        "error": rng.choice([None, None, None, None, "refused"]),
        "body": search_page["body"] if is_search else rng.choice([None, "<p>가</p>"]),
    }


def _random_day_file_lines(rng: random.Random) -> list[dict]:
    def make_valid_fields() -> list[str]:
        text = rng.choice(
            [
                "",
                '""',
                " a ",
                '"a, b"',
                '"say ""hi"""',
                'mid"dle',
                ' "a"',
                '"a\\"',
                '""""',
                "#",
                "국밥",
            ]
        )
        return [
            rng.choice(["{}", '"{}"', "0{}"]).format(_random_place_id(rng, PLACE_IDS)),
            *[text] * 5,
            rng.choice(["127.0000000000005", "-999.9999999999994", "", "5"]),
            "37.5",
            rng.choice(["4.25", "-0.05", "99.94", ""]),
            rng.choice(["-9223372036854775808", "", '"7"']),
            "0",
            '"[1.0, 2.0]"',
            "None",
            rng.choice(["2025-02-13", "20240229", ""]),
        ]

    def make_malformed_line(position: int, text: str) -> str:
        fields = make_valid_fields()
        fields[position] = text
        return ",".join(fields)

    invalid_values = {
        0: ["", " 1", "+1", "1.0", "9223372036854775808"],
        1: ['"a"b', "a,b"],
        6: ["999.9999999999995", "1e2", ".5"],
        7: ["5."],
        8: ["99.95", "NaN"],
        9: ['"1,234"'],
        10: ["\N{ARABIC-INDIC DIGIT THREE}"],
        13: ['"open', "2025-02-30", "2025-2-3", "2025-0213", "2025-02-13 "],
    }
    malformed_lines = [
        "",
        " ",
        "1,2",
        '"',
        *(
            make_malformed_line(position, text)
            for position, texts in invalid_values.items()
            for text in texts
        ),
    ]
    files = {
        ("z.csv", 12): [],
        ("b.csv", 13): [],
        ("a b/가.csv", 13): [],
        ("c.csv", 14): malformed_lines,
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "file_date": date(2025, 2, day),
            "line": line,
        }
        for (name, day), extra_lines in files.items()
        for line_no, line in enumerate(
            [",".join(make_valid_fields()) for _ in range(25)] + extra_lines, 1
        )
    ]


def _random_timestamp(rng: random.Random):
    minutes = rng.choice(
        [30, 60, 60 * 24 * 50, -10, 10 * rng.randrange(12), 10 * rng.randrange(200)]
    )
    return (
        None
        if rng.random() < 0.1
        else NOW - timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1, -1]))
    )


def _random_dag_run(rng: random.Random) -> dict:
    started_at = _random_timestamp(rng)
    ended_at = (started_at or NOW) + timedelta(
        minutes=rng.choice([-1, 0, 7.5, 30, 40, 60, 200])
    )
    return {
        "dag_id": rng.choice(["watch", "watch", "watch", "Watch", "load", "score"]),
        "state": rng.choice(STATES),
        "start_date": started_at,
        "end_date": ended_at if rng.random() < 0.8 else None,
    }


def _random_task_instance(rng: random.Random, task_run_id: int) -> dict:
    run_id = rng.choice([3, rng.randrange(220), rng.randrange(30)])
    task = {
        "task_run_id": task_run_id,
        "run_id": run_id,
        "task_id": f"t{task_run_id % 5}",
        "try_number": task_run_id % 3,
    }
    return task | _random_dag_run(rng)
