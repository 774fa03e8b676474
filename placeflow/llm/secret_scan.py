"""Finding credentials in text: by well-known patterns, and by a battery of randomness tests for all other keys.

Every long token in a key-like encoding is tested against the hypothesis that it is random. The Benjamini-Hochberg
procedure then dismisses the patterned ones, such as identifiers and paths, and the rest are reported. It runs over the
whole corpus, apart for each encoding and band of lengths, because the tests gain power with length. So of the tokens
dismissed in a band, no more than the chosen share is expected to be random keys.
"""

import re
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    log10,
    transform,
    try_element_at,
)

from placeflow.functions.values import constant
from placeflow.llm.batches import Batches, map_batches, text_batches
from placeflow.llm.frames import texts_of
from placeflow.llm.randomness import inferred_encoding, randomness_p_value
from placeflow.operators.reuse import materialize

# Each kind of secret with its pattern, whose last group is the secret, and the least length of that group.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
MIN_TOKEN_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.005
# P-values are counted on a logarithmic grid, rounded up, which bounds what is collected and errs towards reporting.
LEVELS_PER_DECADE, DECADES = 20, 20

_SPANS = "array<struct<kind: string, start: int, end: int, stratum: string, p_value: double>>"
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "stratum": pa.string(),
        "p_value": pa.float64(),
    }
)


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    min_length: int = MIN_TOKEN_LENGTH,
    whole_matches: bool = False,
) -> DataFrame:
    """(`doc_id`, `spans`): each secret as (`kind`, `start`, `end`) in code points, the end exclusive.

    The span of an assignment is its value. With `whole_matches` it starts at the keyword before that value.

    Spans are ordered by start, and on a tie by kind: those of PATTERNS, then "random". Spans of different patterns may
    overlap. A token that lies within a pattern's span is not tested again. A null or empty text has no spans, a long
    one is scanned whole, and a repeated row each time. Rows without an id and other columns are ignored, and an empty
    table gives no rows.
    """
    if min_length < 8:
        raise ValueError("the tests need tokens of at least 8 symbols")
    schema = f"doc_id bigint, spans {_SPANS}"
    texts = texts_of(documents)
    scanned = materialize(
        map_batches(
            texts, _scan, schema, min_length=min_length, whole_matches=whole_matches
        )
    )
    cutoffs = constant(_cutoffs(scanned, false_discovery_rate), "map<string, int>")

    def stands(span: Column) -> Column:
        return coalesce(
            _level(span["p_value"]) < try_element_at(cutoffs, span["stratum"]),
            lit(True),
        )

    spans = transform(
        F.filter("spans", stands), lambda span: span.dropFields("stratum", "p_value")
    )
    return scanned.select("doc_id", spans.alias("spans"))


def _level(p_value: Column) -> Column:
    return floor(-log10(greatest(p_value, lit(10.0**-DECADES))) * LEVELS_PER_DECADE)


def _cutoffs(scanned: DataFrame, rate: float) -> dict[str, int]:
    """For each stratum in which any token is dismissed, the level from which on they are."""
    tested = scanned.select(inline("spans")).filter(col("kind") == RANDOM)
    histogram = (
        tested.groupBy("stratum", _level(col("p_value")).alias("level"))
        .count()
        .collect()
    )
    cutoffs = {}
    for stratum, cells in groupby(
        sorted(histogram, reverse=True), lambda cell: cell.stratum
    ):
        counts = {level: count for _, level, count in cells}
        rank, total = 0, sum(counts.values())
        for level, count in counts.items():
            rank += count
            if 10 ** (-level / LEVELS_PER_DECADE) <= rate * rank / total:
                cutoffs[stratum] = level
    return cutoffs


def _scan(batches: Batches, min_length: int, whole_matches: bool) -> Batches:
    patterns = PATTERNS | {RANDOM: (rf"([A-Za-z0-9+/_-]{{{min_length},}})", min_length)}
    for batch in text_batches(batches):
        found = [[] for _ in range(len(batch))]
        for kind, (pattern, least) in patterns.items():
            # Arrow's automaton passes over the many texts without a match far faster than a backtracking search.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(batch["text"], pattern)
            ).to_pylist():
                text = batch["text"][row].as_py().decode(errors="replace")
                matches = [
                    match
                    for match in re.finditer(pattern, text, re.ASCII)
                    if len(match[1]) >= least
                ]
                if kind == RANDOM:
                    found[row] += _tested(matches, found[row], len(text))
                else:
                    found[row] += [
                        (kind, *match.span(0 if whole_matches else 1), None, None)
                        for match in matches
                    ]
        ordered = [sorted(spans, key=lambda span: span[1]) for spans in found]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(ordered, pa.list_(_SPAN))}
        )


def _tested(
    tokens: list[re.Match], known: list[tuple], text_length: int
) -> list[tuple]:
    covered, spans = bytearray(text_length), []
    for _, start, end, *_ in known:
        covered[start:end] = b"\1" * (end - start)
    for token in tokens:
        if 0 in covered[token.start() : token.end()] and (
            encoding := inferred_encoding(token[0])
        ):
            stratum = f"{encoding}/{len(token[0]).bit_length()}"
            spans.append(
                (RANDOM, *token.span(), stratum, randomness_p_value(token[0], encoding))
            )
    return spans
