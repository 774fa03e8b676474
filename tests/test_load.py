from datetime import date
from itertools import product
from pathlib import Path

import pytest

from placeflow.jobs.load import (
    InvalidDayFileError,
    export_days,
    load_day,
    load_days,
    load_with_quarantine,
)
from placeflow.sources import day_files, tables
from placeflow.sources.inputs import read_input
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    frame,
    run_equivalent_sql,
    values,
)

HEADER = "\N{BYTE ORDER MARK}id,name"
DAYS = [date(2025, 2, day) for day in (12, 13, 14)]


def _make_csv_line(place_id: int) -> str:
    return f"{place_id},name,,,,,127.5,37.5,4.5,1,2,[],,20250212"


def _write_landing_file(landing_dir: Path, day: date, *lines: str) -> None:
    path = Path(day_files.day_path(str(landing_dir), day))
    path.mkdir(parents=True)
    (path / "places.csv").write_text("".join(f"{line}\n" for line in lines), "utf-8")


# Synthetic test files, deliberately corrupted.
@pytest.mark.parametrize(
    "lines",
    [
        (HEADER, _make_csv_line(2), ""),
        ("", _make_csv_line(2)),
        (_make_csv_line(2), HEADER),
    ],
)
def test_malformed_line_fails_daily_load_and_leaves_table_unchanged(
    warehouse, tmp_path, lines
):
    _write_landing_file(tmp_path, DAYS[0], HEADER, _make_csv_line(1), _make_csv_line(1))
    _write_landing_file(tmp_path, DAYS[1], *lines)
    load_day(warehouse, str(tmp_path), DAYS[0])
    with pytest.raises(InvalidDayFileError, match="places.csv"):
        load_day(warehouse, str(tmp_path), DAYS[1])
    assert values(warehouse.read(tables.RAW_PLACES), "id") == [(1,), (1,)]


def test_days_after_failed_day_load_even_when_empty(warehouse, tmp_path):
    for day, lines in zip(DAYS, [[_make_csv_line(1)], ["1,2"], []]):
        _write_landing_file(tmp_path, day, HEADER, *lines)
    assert list(load_days(warehouse, str(tmp_path), DAYS[::-1])) == [DAYS[1]]
    assert warehouse.read(tables.RAW_PLACES).isEmpty()


def test_crash_before_commit_preserves_previous_table(
    warehouse, tmp_path, stop_at_commit
):
    for place_id, day in enumerate(DAYS):
        _write_landing_file(tmp_path, day, HEADER, _make_csv_line(place_id))
    stop_at_commit("raw_places", nth=2)
    with pytest.raises(SimulatedCrash):
        load_days(warehouse, str(tmp_path), DAYS)
    assert values(warehouse.read(tables.RAW_PLACES), "id") == [(0,)]
    load_day(warehouse, str(tmp_path), DAYS[1])
    assert values(warehouse.read(tables.RAW_PLACES), "id") == [(1,)]


def test_large_files_are_written_in_chunks_and_read_in_splits(
    spark, awkward, warehouse, monkeypatch
):
    monkeypatch.setattr(day_files, "MAX_PIECE", 10)
    day_files.write_lines_as_day_files(
        read_input(spark, awkward, "day_file_lines"), warehouse.day_files
    )
    assert (
        len(
            list(Path(day_files.day_path(warehouse.day_files, DAYS[1])).glob("*/*.txt"))
        )
        == 6
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        load_day(warehouse, warehouse.day_files, DAYS[1])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        warehouse.read(tables.RAW_PLACES), run_equivalent_sql(awkward, "load_day_files")
    )


def test_export_round_trips_special_characters(spark, warehouse):
    characters = [
        '"',
        ",",
        " ",
        "\\",
        "\t",
        "\r",
        "\n",
        "\0",
        "#",
        "a",
        "\N{BYTE ORDER MARK}",
        "\N{POT OF FOOD}",
    ]
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    places = [
        {"id": place_id, "update_time": DAYS[0], "place_name": name}
        for place_id, name in enumerate(names)
    ]
    reloaded = export_days(frame(spark, "place_raw", places), warehouse.day_files)
    assert values(reloaded, "id", "place_name") == list(enumerate(names))


def test_quarantine_load_is_idempotent_and_line_counts_reconcile(
    spark, awkward, warehouse
):
    lines = read_input(spark, awkward, "day_file_lines")
    valid_count, invalid_count = load_with_quarantine(warehouse, lines)
    assert load_with_quarantine(warehouse, lines) == (valid_count, invalid_count)
    assert (
        warehouse.read(tables.ACCEPTED_LINES).count(),
        warehouse.read(tables.QUARANTINE).count(),
    ) == (valid_count, invalid_count)
    assert (
        lines.filter("line_no = 1").count() + valid_count + invalid_count
        == lines.count()
    )
