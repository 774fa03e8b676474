"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key size node score kept bucket digest start length offset sequence_id keep_id rows value kind".split()
SYLLABLES = "an er in on re ti the ble ño ü ção sch".split()

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: list[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{tag}x{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_edge_case_rows(first_id: int = 9000) -> Rows:
    """Return rows with null, empty, blank, tiny and very long texts, plus a duplicate row and a row with a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "nul\0byte 🙂 é",
        "y" * 70_000,
        generate_text(-1, 30_000),
        generate_text(-2, 60),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, generate_text(-3, 60))]


def documents(
    spark: SparkSession, rows: Rows, columns: tuple[str, str] = ("doc_id", "text")
) -> DataFrame:
    """Build a multi-partition DataFrame with extra null columns that collide with the operators' column names."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table([ids, texts], names=list(columns))).repartition(
        3
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(None).cast("string"))
    )


def normalize_rows(rows: Rows) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def tokenize(text: str) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())


def collect_by_id(
    result_df: DataFrame, input_rows: Rows, key: str = "doc_id"
) -> dict[int, dict]:
    """Collect results by ID, asserting one row per input row with a non-null ID and identical rows for duplicate IDs."""
    result_rows = collect_rows(result_df)
    rows_by_id = {row[key]: row for row in result_rows}
    assert sorted(row[key] for row in result_rows) == sorted(
        doc_id for doc_id, _ in normalize_rows(input_rows)
    )
    assert all(row == rows_by_id[row[key]] for row in result_rows)
    return rows_by_id


def forbid_python_on_executors(monkeypatch) -> None:
    """Fail if Python code is sent to the executors. All such code goes through CloudPickleSerializer.dumps."""

    def fail_on_serialize(*_):
        raise AssertionError("Python code was sent to the executors")

    monkeypatch.setattr(
        "pyspark.serializers.CloudPickleSerializer.dumps", fail_on_serialize
    )
