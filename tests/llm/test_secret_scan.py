"""Tests for secret detection. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from placeflow.llm import randomness
from placeflow.llm.queries import secret_spans
from placeflow.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
WORDS = "abstract factory service manager request handler config default buffer stream reader value".split()


def find_baseline_spans(text: str) -> list[str]:
    matches = [
        *(
            ("assign", match.span(), match[2], 6)
            for match in re.finditer(
                SECRET_ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE
            )
        ),
        *(
            ("access", match.span(), match[0], 20)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
        ),
        *(
            ("hex", match.span(), match[0], 24)
            for match in re.finditer("[0-9a-f]+", text)
        ),
    ]
    matches.sort(key=lambda match: match[1][0])
    return [
        f"{kind}:{start}:{end}"
        for kind, (start, end), secret, min_length in matches
        if len(secret) >= min_length
    ]


def random_key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def test_pattern_spans_match_regex_baseline(spark, tmp_path):
    digest = hashlib.sha1(b"made up").hexdigest()
    texts = [
        f'🙂é Token = "{digest}" and APIKEY\':abcdef, api_key=abcde',
        f"secret=token password=token=abcdefg toKen=abcdefgh passwd\t=abcdefgh {digest[:23]} {digest[:24]}",
        f"AKIA{'Q' * 15} xAKIAAKIA{'7' * 12}z secret:AKIA{'1' * 30}",
        f"{generate_text(1, 30_000)} password: {random_key(random.Random(1), 'base62', 30)}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_id(secret_spans(spark, str(tmp_path)), rows)
    for doc_id, text in normalize_rows(rows):
        baseline = ",".join(find_baseline_spans(text))
        counts = [baseline.count(kind) for kind in ("assign", "access", "hex")]
        # The 23-digit digest is one digit too short for the hex pattern, but the randomness check detects it.
        spans = baseline.replace("hex", "random:68:91,hex") if doc_id == 1 else baseline
        assert list(results[doc_id].values()) == [
            doc_id,
            *counts,
            hashlib.sha256(baseline.encode()).hexdigest(),
            spans,
        ]


def test_secret_spans_covers_full_assignment_and_find_secrets_defaults_to_value(
    spark, tmp_path
):
    rows = [
        (1, f'é Token = "{"ab" * 12}"'),
        (2, "password=abcde"),
        (3, "passwd:abcdef"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_id(secret_spans(spark, str(tmp_path)), rows)
    assert [results[doc_id]["spans"] for doc_id, _ in rows] == [
        "assign:2:35,hex:11:35",
        "",
        "assign:0:13",
    ]
    assert (
        results[1]["base_sha256"]
        == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    )
    assert collect_by_id(find_secrets(documents(spark, rows)), rows)[3]["spans"] == [
        {"kind": "assign", "start": 7, "end": 13}
    ]


def test_detects_random_keys_and_ignores_identifiers(spark):
    rng = random.Random(0)
    encodings = ["upper_hex", "base32", "base36", "base62", "base64", "base64url"]
    keys = [
        random_key(rng, rng.choice(encodings), rng.randint(24, 90)) for _ in range(300)
    ]
    identifiers = [
        rng.choice(["_", "/", "-"]).join(rng.sample(WORDS, 4)) for _ in range(300)
    ]
    identifiers += ["".join(rng.sample(WORDS, 5)).title() + "2" for _ in range(100)]
    identifiers += [
        "".join(word.title() for word in rng.sample(WORDS, 5)) for _ in range(200)
    ]
    identifiers += [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "A1" * 20,
        "9" * 40,
    ]
    rows = [(doc_id, f"é {token}.") for doc_id, token in enumerate(keys + identifiers)]
    results = collect_by_id(find_secrets(documents(spark, rows)), rows)
    detected = [
        {"kind": "random", "start": 2, "end": len(text) - 1} in results[doc_id]["spans"]
        for doc_id, text in rows
    ]
    assert (
        np.mean(detected[:300]) >= 0.97
        and np.mean(detected[300:]) <= 0.02
        and not any(detected[-3:])
    )


@pytest.mark.parametrize(
    "encoding, length", [("hex", 32), ("base32", 26), ("base62", 20), ("base64", 400)]
)
def test_random_key_p_values_are_approximately_uniform(encoding, length):
    rng = random.Random(length)
    keys = [random_key(rng, encoding, length) for _ in range(800)]
    p_values = np.array([randomness.randomness_p_value(key, encoding) for key in keys])
    assert np.mean(p_values < 0.005) < 0.03 and 0.4 < np.mean(p_values < 0.5) < 0.6


def test_each_randomness_check_detects_its_target_pattern():
    ascending = list(range(64))
    assert (
        randomness.symbol_uniformity(ascending, 64) == 1
        and randomness.symbol_uniformity([3, 60] * 16, 64) < 1e-9
    )
    assert (
        randomness.runs_test(ascending, 64) < 1e-9
        and randomness.serial_correlation(ascending) < 1e-9
    )


@pytest.mark.parametrize(
    "statistic, freedom",
    [(3.841, 1), (5.991, 2), (15.507, 8), (24.996, 15), (82.529, 63)],
)
def test_chi_squared_tail_at_five_percent_critical_values(statistic, freedom):
    assert randomness.chi_squared_tail(statistic, freedom) == pytest.approx(
        0.05, abs=1e-4
    )
