"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the words and then the highest-order n-grams. Each shard's task writes its counts as sorted hash arrays
and emits what the next lower order needs: the number of distinct words preceding each n-gram (its continuation count)
and the counts of the words following it. Nothing is pruned. Scoring memory-maps the arrays and needs no shuffle.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per document. The initial
contexts are padded with start tokens.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from placeflow.llm.batches import (
    Batches,
    as_uri,
    map_batches,
    offsets_to_group_ids,
    text_batches,
)
from placeflow.llm.frames import shuffle_partitions, task_count, select_texts
from placeflow.llm.hash_arrays import (
    BLOCK_SCHEMA,
    Counts,
    Layout,
    MappedTable,
    downcast,
    write_shard,
)
from placeflow.llm.words import combine_hashes, split_words
from placeflow.sources.files import Location

GRAMS_PER_SHARD = 1_000_000
BATCH_BYTES = 6 << 20
# Maximum number of blocks a task splits its counts into, to keep blocks large. More shards require extra shuffles.
FAN_OUT = 256
# Paths with this prefix are on a mount shared by all executors.
MOUNTED = "file:"
END_HASH = 0
UNKNOWN_ID, START_ID, FIRST_WORD_ID = 0, 1, 2
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# A context n-gram stores its own count, its successors' total count, and the number of successors with count 1, 2, 3+.
CONTEXT_WIDTH = 5

_WORD_LAYOUT = Layout(1, 1, lambda labels: labels[0].astype(np.uint64))


@dataclass(frozen=True)
class LanguageModel:
    """The storage location and global statistics of a trained model.

    `tables` lists the vocabulary subfolder, then the n-gram subfolders. Like `discounts`, these are ordered by n.
    """

    folder: str
    tables: list[str]
    tokens: int
    vocabulary: int
    word_shards: int
    gram_shards: int
    discounts: list[list[float]]
    unigram_total: int
    unigram_reserve: float

    @property
    def order(self) -> int:
        return len(self.discounts)


def train_language_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    grams_per_shard: int = GRAMS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train a model on all documents, including duplicates, and write it to a new folder on shared storage.

    An empty text contributes only its end token. With no documents, the vocabulary is empty and every token has
    probability 1.
    """
    spark = documents.sparkSession
    model_dir = Location(spark, folder)
    table_names = [f"{n}-{uuid.uuid4().hex}" for n in range(order + 1)]
    if order < 1 or fan_out < 2 or model_dir.exists():
        raise ValueError(
            "a model needs an order of 1 or more, a fan-out of 2 or more, and a folder of its own"
        )
    tables = [(model_dir / name).absolute for name in table_names]
    texts = select_texts(documents).select("text")
    word_shards = shuffle_partitions(documents)
    word_blocks = map_batches(
        texts, _count_words, BLOCK_SCHEMA, ranges=min(word_shards, fan_out)
    )
    word_blocks = _shuffle_by_shard(word_blocks, _WORD_LAYOUT, word_shards, fan_out)
    sizes = map_batches(
        word_blocks,
        _store_words,
        "tokens bigint, words bigint",
        table=tables[0],
        shards=word_shards,
    )
    num_tokens, vocab_size = sizes.groupBy().sum().first()

    shards = num_tokens // grams_per_shard + 1
    vocab_path = _distribute_folder(spark, tables[0])
    ranges = min(shards, fan_out)
    blocks = map_batches(
        texts,
        _count_ngrams,
        BLOCK_SCHEMA,
        words=vocab_path,
        word_shards=word_shards,
        order=order,
        ranges=ranges,
    )
    for n in range(order, 0, -1):
        layout = Layout(n, 1 if n == order else CONTEXT_WIDTH, _ngram_keys)
        store_kwargs = {
            "table": tables[n],
            "layout": layout,
            "shards": shards,
            "ranges": ranges,
        }
        blocks = map_batches(
            _shuffle_by_shard(blocks, layout, shards, fan_out),
            _store_ngrams,
            BLOCK_SCHEMA,
            **store_kwargs,
        )
    blocks.write.format("noop").mode("overwrite").save()

    count_stats = _counts_of_counts(spark, tables[1:], shards)
    discounts = [_estimate_discounts(stats[1:5]) for stats in count_stats]
    total, n1, n2, *n3_plus = count_stats[0]
    backoff_mass = float(np.dot(discounts[0], [n1, n2, sum(n3_plus)]))
    model = LanguageModel(
        model_dir.absolute,
        table_names,
        num_tokens,
        vocab_size,
        word_shards,
        shards,
        discounts,
        total,
        backoff_mass,
    )
    (model_dir / "model.json").create_record(asdict(model))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    model_dir = Location(spark, folder)
    return LanguageModel(
        **(model_dir / "model.json").read_record() | {"folder": model_dir.absolute}
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (`doc_id`, `n_tokens`, `n_known`, `base_score`, `score`, `perplexity`) for each document.

    `score` is the text's log10 probability under the model, with all unknown words sharing one vocabulary entry.
    `base_score` is its log10 probability under a unigram baseline with add-one smoothing.

    Null or empty text is scored as a single end token, long text is not truncated, and duplicate rows are each scored.
    Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    tables = [
        _distribute_folder(documents.sparkSession, f"{model.folder}/{name}")
        for name in model.tables
    ]
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    scores = map_batches(
        select_texts(documents), _score, schema, model=model, tables=tables
    )
    return scores.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )


def _distribute_folder(spark: SparkSession, folder: str) -> str:
    """Return a mounted folder's local path, or fetch any other once per executor and return its SparkFiles name."""
    if folder.startswith(MOUNTED):
        return folder.removeprefix(MOUNTED)
    spark.sparkContext.addFile(as_uri(folder), recursive=True)
    return folder.rpartition("/")[2]


def _mapped(path: str, shards: int, width: int) -> MappedTable:
    return MappedTable(
        path if os.path.isabs(path) else SparkFiles.get(path), shards, width
    )


def _shuffle_by_shard(
    blocks: DataFrame, layout: Layout, shards: int, fan_out: int
) -> DataFrame:
    """Colocate each shard's blocks in one task, aggregating and splitting them into finer key ranges at each stage.

    An empty block is added for every shard so that shards with no rows are still written.
    """
    ranges = fan_out
    while ranges < shards:
        ranges = min(ranges * fan_out, shards)
        rebalanced = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
        blocks = map_batches(
            rebalanced, _split_blocks, BLOCK_SCHEMA, layout=layout, ranges=ranges
        )
    empty_blocks = blocks.sparkSession.range(0, shards, 1, 1).selectExpr(
        "int(id) shard", "0 size", "array() planes"
    )
    num_partitions = task_count(blocks, shards)
    partitioned = blocks.union(empty_blocks).repartitionById(num_partitions, "shard")
    return (
        partitioned
        if num_partitions == shards
        else partitioned.sortWithinPartitions("shard")
    )


def _counts_of_counts(
    spark: SparkSession, tables: list[str], shards: int
) -> list[list[int]]:
    """Return each order's total count and its number of n-grams with a count of 1, 2, 3, 4 and 5+."""
    tables = [_distribute_folder(spark, table) for table in tables]
    partials = map_batches(
        spark.range(shards),
        _count_frequencies,
        "cell bigint, total bigint",
        tables=tables,
        shards=shards,
    )
    totals = [
        total for _, total in sorted(partials.groupBy("cell").sum("total").collect())
    ]
    return np.reshape(totals, (len(tables), -1)).tolist()


def _estimate_discounts(count_freqs: list[int]) -> list[float]:
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        count - (count + 1) * ratio * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return np.insert(
        words.hashes, words.bounds[1:], END_HASH
    ), words.bounds + np.arange(len(words.bounds))


def _pad_documents(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each document with start tokens. Return the padded ids and the positions of the original tokens."""
    positions = np.arange(len(ids)) + (offsets_to_group_ids(offsets) + 1) * (order - 1)
    padded = np.full(positions[-1] + 1, START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _ngram_keys(ids: list[np.ndarray]) -> np.ndarray:
    return combine_hashes(column.astype(np.uint64) for column in ids)


def _ngram_counts(ids: list[np.ndarray], counts: list[np.ndarray]) -> Counts:
    return Counts(_ngram_keys(ids), ids, counts)


def _count_words(batches: Batches, ranges: int) -> Batches:
    buffer = []
    for batch in text_batches(batches):
        hashes, counts = np.unique(_token_hashes(batch["text"])[0], return_counts=True)
        buffer.append(Counts(hashes, [hashes], [counts]))
        if sum(len(chunk.keys) for chunk in buffer) >= GRAMS_PER_SHARD:
            yield Counts.joined(buffer).summed().blocks(ranges)
            buffer = []
    if buffer:
        yield Counts.joined(buffer).summed().blocks(ranges)


def _count_ngrams(
    batches: Batches, words: str, word_shards: int, order: int, ranges: int
) -> Batches:
    vocabulary = _mapped(words, word_shards, 1)
    for batch in text_batches(batches, BATCH_BYTES):
        hashes, offsets = _token_hashes(batch["text"])
        (ids,), rows = vocabulary.look_up(hashes)
        padded, positions = _pad_documents(downcast(ids)[rows], offsets, order)
        ngrams = _ngram_counts(
            [padded[positions - lag] for lag in reversed(range(order))],
            [np.ones(len(positions), np.uint8)],
        )
        yield ngrams.summed().blocks(ranges)


def _partial_sums(batches: Batches, layout: Layout) -> Iterator[tuple[int, Counts]]:
    """Aggregate each shard's blocks in chunks of bounded size, yielding (shard, partial counts)."""
    blocks = (
        block
        for batch in batches
        for row in range(len(batch))
        for block in batch.slice(row, 1).to_pylist()
    )
    for shard, shard_blocks in groupby(blocks, itemgetter("shard")):
        buffer, buffered_rows = [], 0
        for block in shard_blocks:
            buffer.append(layout.unpacked(block["size"], block["planes"]))
            buffered_rows += block["size"]
            if buffered_rows > 2 * GRAMS_PER_SHARD:
                yield shard, Counts.joined(buffer).summed()
                buffer, buffered_rows = [], 0
        if buffer:
            yield shard, Counts.joined(buffer).summed()


def _split_blocks(batches: Batches, layout: Layout, ranges: int) -> Batches:
    for _, counts in _partial_sums(batches, layout):
        yield counts.blocks(ranges)


def _reduce_shards(batches: Batches, layout: Layout) -> Iterator[tuple[int, Counts]]:
    for shard, partials in groupby(_partial_sums(batches, layout), itemgetter(0)):
        yield shard, reduce(
            lambda *pair: Counts.joined(pair).summed(), map(itemgetter(1), partials)
        )


def _store_words(batches: Batches, table: str, shards: int) -> Batches:
    """Write the vocabulary, interleaving ids across shards by descending frequency so frequent words get small ids."""
    for shard, words in _reduce_shards(batches, _WORD_LAYOUT):
        (counts,) = words.counts
        ids = np.empty(len(counts), np.int64)
        ids[np.argsort(counts, kind="stable")[::-1]] = (
            FIRST_WORD_ID + shard + shards * np.arange(len(counts))
        )
        write_shard(
            table, shard, shards, words.keys, [downcast(ids), counts], kept_bits=64
        )
        yield pa.record_batch({"tokens": [int(counts.sum())], "words": [len(counts)]})


def _store_ngrams(
    batches: Batches, table: str, layout: Layout, shards: int, ranges: int
) -> Batches:
    for shard, ngrams in _reduce_shards(batches, layout):
        write_shard(table, shard, shards, ngrams.keys, ngrams.counts, kept_bits=32)
        if layout.labels > 1:
            yield from (
                counts.summed().blocks(ranges) for counts in _lower_order_counts(ngrams)
            )


def _lower_order_counts(ngrams: Counts) -> Iterator[Counts]:
    """Yield a continuation count of 1 for each observed n-gram's suffix, and successor statistics for its prefix."""
    is_observed = ngrams.counts[0] > 0
    ids = [column[is_observed] for column in ngrams.labels]
    counts = ngrams.counts[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    yield _ngram_counts(ids[1:], [zeros + 1, zeros, zeros, zeros, zeros])
    yield _ngram_counts(ids[:-1], [zeros, counts, counts == 1, counts == 2, counts > 2])


def _count_frequencies(batches: Batches, tables: list[str], shards: int) -> Batches:
    totals = np.zeros((len(tables), 6), np.int64)
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        for row, table in zip(totals, tables):
            shard_data = _mapped(table, shards, 1).shard(shard)
            counts = shard_data.columns[0][shard_data.codes]
            row += [
                int(counts.sum()),
                *np.bincount(np.minimum(counts, 5).astype(np.uint8), minlength=6)[1:],
            ]
    yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})


def _score(batches: Batches, model: LanguageModel, tables: list[str]) -> Batches:
    vocabulary = _mapped(tables[0], model.word_shards, 2)
    ngram_tables = [
        _mapped(table, model.gram_shards, 1 if table == tables[-1] else CONTEXT_WIDTH)
        for table in tables[1:]
    ]
    for batch in text_batches(batches, BATCH_BYTES):
        hashes, offsets = _token_hashes(batch["text"])
        (ids, counts), rows = vocabulary.look_up(hashes)
        baseline_log_probs = np.log10(
            (counts + 1) / (model.tokens + model.vocabulary + 1)
        )
        probabilities = _probabilities(
            model,
            ngram_tables,
            *_pad_documents(downcast(ids)[rows], offsets, model.order),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(
                    (ids != UNKNOWN_ID)[rows], offsets[:-1], dtype=np.int64
                ),
                "base_score": np.add.reduceat(baseline_log_probs[rows], offsets[:-1]),
                "score": np.add.reduceat(np.log10(probabilities), offsets[:-1]),
            }
        )


def _probabilities(
    model: LanguageModel, tables: list[MappedTable], ids: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Compute token probabilities by interpolating from the uniform distribution up to the highest order.

    The n-gram ending just before a token is that token's context at the next order.
    """
    probabilities = np.full(len(places), 1 / (model.vocabulary + 1))
    total = model.unigram_total
    backoff_mass = model.unigram_reserve
    for n, (table, discounts) in enumerate(zip(tables, model.discounts), 1):
        (counts, *successor_stats), rows = table.look_up(
            _ngram_keys([np.roll(ids, lag) for lag in reversed(range(n))])
        )
        discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
        np.divide(
            discounted[rows[places]] + backoff_mass * probabilities,
            total,
            out=probabilities,
            where=total > 0,
        )
        if successor_stats:
            contexts = rows[places - 1]
            total = successor_stats[0][contexts]
            backoff_mass = sum(
                map(np.multiply, model.discounts[n], successor_stats[1:])
            )[contexts]
    return probabilities
