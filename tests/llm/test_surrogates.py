"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import re
import unicodedata
from ipaddress import IPv6Address

import pytest

from placeflow.llm import surrogates
from placeflow.llm.entities import Names
from placeflow.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpus import (
    collect_by_id,
    documents,
    forbid_python_on_executors,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
)
from tests.support import values

PII_FREE_TEXT = "Apache License, Version 2.0, of 2025-01-06 costs 1,234.50; see 1.2.3.4.5, 999.1.1.1 and a1234567890123456b."
TEXTS = [
    "Mail Jo.Doe7@mail.example.com, or jo.doe7@MAIL.example.com, not éçan.3@example.org.",
    "Call +1 (803) 555-0151 or 803.555.0151 or 803-555-0152 10.0.200.35",
    "4111 1111 1111 1111|4111111111111111|5500000000000005|123-45-6789|DE89 3704 0044 0532 0130 00",
    "Anna Schmidt met Peter Schmidt and Dr. Okafor ; Schmidt thanked Anna and Okafor",
    "Ольга Иванова, Иван Петров, Ελένη Παπαδάκη, 김민준은",
    "Anna Schmidt again, at jo.doe7@mail.example.com",
    f"{generate_text(5, 20_000)} 10.0.200.35",
    PII_FREE_TEXT,
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), *make_edge_case_rows()]


def shape(text: str) -> str:
    masked_chars = (
        "A" if char.isupper() else "a" if char.isalpha() else char for char in text
    )
    return re.sub(r"\d", "9", "".join(masked_chars))


@pytest.fixture(scope="module")
def replaced(spark) -> dict[int, dict]:
    with pytest.MonkeyPatch.context() as monkeypatch:
        forbid_python_on_executors(monkeypatch)
        return collect_by_id(
            replace_personal_data(documents(spark, ROWS), "a test key"), ROWS
        )


def test_texts_without_pii_are_unchanged(replaced):
    for doc_id, text in [*normalize_rows(make_edge_case_rows()), (7, PII_FREE_TEXT)]:
        assert replaced[doc_id] == {
            "doc_id": doc_id,
            "text": text,
            "n_entities": 0,
            "kinds": [],
        }


def test_replaces_values_and_preserves_formats(replaced):
    assert [shape(replaced[doc_id]["text"]) for doc_id in range(3)] == list(
        map(shape, TEXTS[:3])
    )
    assert replaced[1]["kinds"] == ["phone", "phone", "phone", "ip_address"]
    assert replaced[2]["kinds"] == ["card", "card", "card", "national_id", "iban"]
    combined_text = " ".join(replaced[doc_id]["text"] for doc_id in range(7)).lower()
    assert not re.search(
        r"doe7|example|555.015|10\.0\.200|1111 1111|123-45|3704 0044|schmidt|okafor|иванова",
        combined_text,
    )


def test_surrogates_are_consistent_and_unique_per_entity(replaced):
    first, second, third = re.findall(r"\S+@[\w.]+\w", replaced[0]["text"].lower())
    assert (
        first == second != third
        and replaced[5]["text"].endswith(first)
        and first.endswith(".com")
    )
    digits = re.sub(r"\D", "", replaced[1]["text"])
    assert digits[0] == "1" and digits[1:11] == digits[11:21] != digits[21:31]
    assert replaced[1]["text"].split()[-1] == replaced[6]["text"].split()[-1]
    words = replaced[3]["text"].split()
    original_words = TEXTS[3].split()
    assert list(map(words.index, words)) == list(
        map(original_words.index, original_words)
    )
    assert (
        replaced[3]["n_entities"] == 8 and replaced[5]["text"].split()[:2] == words[:2]
    )


def test_name_surrogates_preserve_gender_and_script(replaced):
    def get_name_group(name):
        return next(group for group in Names().groups if name in group)

    latin = replaced[3]["text"].split()
    non_latin = replaced[4]["text"].replace(",", "").split()
    replacements = {
        "Anna": latin[0],
        "Peter": latin[3],
        "Ольга": non_latin[0],
        "Иван": non_latin[2],
        "Ελένη": non_latin[4],
    }
    for original, surrogate in (
        replacements | {"김": non_latin[6][0], "민준": non_latin[6][1:3]}
    ).items():
        assert surrogate != original and surrogate in get_name_group(original)
    assert re.fullmatch(
        "[А-Я][а-я]{3}ова [А-Я][а-я]{3}ов [Α-Ω][α-ω]{7}", " ".join(non_latin[1:6:2])
    )


def test_detects_names_after_titles_initials_and_particles(spark):
    names_by_text = {
        "Prof. Dr. Okafor spoke, and Okafor left": {"Okafor"},
        "ask Mrs. Ngozi Adeyemi or just Adeyemi": {"Ngozi", "Adeyemi"},
        "by John F. Quillfeather and Dr. K. Osei": {"John", "Quillfeather", "Osei"},
        "with Anna van der Meulen and Herr von Arx": {"Anna", "Meulen", "Arx"},
        "to Maria Xochitl Arrieta Dr. Nu\u0301n\u0303ez wrote": {
            "Maria",
            "Xochitl",
            "Arrieta",
            "Nu\u0301n\u0303ez",
        },
        "The Old Bridge by the Rio de Oro, says plan B. Then feed::add ran at 20:15:00": set(),
    }
    rows = list(enumerate(names_by_text))
    results = collect_by_id(
        replace_personal_data(documents(spark, rows), "a test key"), rows
    )
    for doc_id, text in rows:
        word_pairs = zip(text.split(), results[doc_id]["text"].split(), strict=True)
        assert all(
            (original != word) == (original in names_by_text[text])
            for original, word in word_pairs
        )


def test_surrogates_preserve_email_script_and_ipv6_notation(spark):
    emails = [
        "さくら@example.jp",
        "サクラ@example.jp",
        "سلمى@example.eg",
        "נועה@example.il",
        "अनिल@example.in",
    ]
    ipv6_variants = [
        "2001:db8::8a2e:7",
        "2001:0DB8:0000:0000:0000:0000:8A2E:0007",
        "2001:db8:0:0:0:0:8a2e:7",
    ]
    rows = list(enumerate([*ipv6_variants, "2001:db8:8a2e::7", "fe80::1c2d", *emails]))
    results = collect_by_id(
        replace_personal_data(documents(spark, rows), "a test key"), rows
    )
    replacements = {text: results[doc_id]["text"] for doc_id, text in rows}
    for original in emails:
        local_part = replacements.pop(original).partition("@")[0]
        scripts = {
            unicodedata.name(char).split()[0] for char in local_part + original[0]
        }
        assert len(scripts) == 1 and not local_part.startswith(original[:3])
    first, second, third, other, link_local = map(IPv6Address, replacements.values())
    assert first == second == third != other and link_local.is_link_local
    for original, text in replacements.items():
        assert IPv6Address(text) != IPv6Address(original) and re.sub(
            r"\w", "x", text
        ) == re.sub(r"\w", "x", original)


def test_check_digits_and_ranges_are_valid(replaced):
    spaced_card, card, other_card, _, iban = (
        replaced[2]["text"].replace(" ", "").split("|")
    )
    assert spaced_card == card and (card[0], other_card[0]) == ("4", "5")
    for number in (card, other_card):
        assert (
            sum(
                sum(divmod(int(digit) * (1 + index % 2), 10))
                for index, digit in enumerate(number[::-1])
            )
            % 10
            == 0
        )
    assert (
        iban.startswith("DE")
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )
    assert max(map(int, replaced[1]["text"].split()[-1].split("."))) <= 255


def test_surrogates_depend_on_key_but_not_row_order_or_execution_plan(
    spark, replaced, monkeypatch, many_tasks
):
    monkeypatch.setattr(surrogates, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_by_id(
            replace_personal_data(documents(spark, ROWS[::-1]), "a test key"), ROWS
        )
        == replaced
    )
    assert (
        replace_personal_data(documents(spark, ROWS[:1]), "another key").first().text
        != replaced[0]["text"]
    )


def test_surrogates_without_key_are_deterministic_and_corpus_specific(spark):
    corpora = [ROWS[:2], ROWS[1::-1], ROWS[:3]]
    first, rerun, other = (
        collect_by_id(replace_personal_data(documents(spark, rows), None), rows)[0]
        for rows in corpora
    )
    assert first == rerun != other


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "DRAWS_PER_LENGTH", 1)
    originals = [f"{number:02}" for number in range(70)]
    entities_df = spark.createDataFrame(
        [("phone", value) for value in originals], "kind string, value string"
    )
    replacements = dict(
        values(assign_surrogates(entities_df, "a test key"), "value", "surrogate")
    )
    assert (
        list(replacements) == originals
        and len(set(replacements.values()) - set(originals)) == 70
    )
