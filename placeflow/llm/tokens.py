"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import struct
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from placeflow.llm.batches import Batches, map_batches, release_memory, text_batches
from placeflow.llm.frames import select_texts

ID_BYTES = 4
BATCH_BYTES = 1 << 20
CACHE_BYTES = 24 << 20

# Normalizer and pre-tokenizer steps that lowercase, drop whitespace and split runs of letters from other characters.
WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# With these steps, a word made of LETTERS followed by MARKS pre-tokenizes into exactly those two runs.
LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
MARKS = "!#$%&*,.:;?|"

_EMPTY_IDS = pa.scalar(b"", pa.large_binary())
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into (`doc_id`, `piece`, `start`, `length`, `ids`), with ids packed as little-endian uint32.

    Each document is encoded without special tokens and terminated with `end_id`, so an empty text yields one id.
    Only documents longer than `capacity` ids are split, into full chunks and a remainder. The tokenizer's JSON file
    only needs to exist on the driver.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    kind = WordEncoder if WordEncoder.suits(definition) else TextEncoder
    broadcast = documents.sparkSession.sparkContext.broadcast(definition)
    df = select_texts(documents).withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        df,
        _tokenize_batches,
        schema,
        kind=kind,
        definition=broadcast,
        capacity=capacity,
        end_id=end_id,
    )


class TextEncoder:
    """Encodes texts as packed token ids with any tokenizer."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        return list(map(self._of_text, texts.to_pylist()))

    def _of_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return _pack_ids(encoding.ids)


class WordEncoder(TextEncoder):
    """Fast path for tokenizers that use WORD_STEPS: produces the same ids, but encodes each distinct word once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = self._tokenizer.model
        self._byte_symbols = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in LETTERS
        }
        self._runs = _TokenCache()
        self._other_words = _TokenCache()

    @staticmethod
    def suits(definition: str) -> bool:
        config = json.loads(definition)
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = normalizer.get("normalizers", []) + pre_tokenizer.get(
            "pretokenizers", []
        )
        added = (token["content"] for token in config["added_tokens"])
        return steps == WORD_STEPS and all(
            token.split() == [token] and token.strip(LETTERS + MARKS) for token in added
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.dictionary_encode(word_lists.flatten())
        ids = self._of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), _EMPTY_IDS
        ).to_pylist()

    def _of_words(self, words: pa.Array) -> pa.Array:
        letters = pc.utf8_rtrim(words, MARKS)
        punct = pc.utf8_ltrim(words, LETTERS)
        is_simple = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(punct)),
            pc.binary_length(words),
        )
        runs = pa.concat_arrays(
            [pc.if_else(is_simple, run, "") for run in (pc.utf8_lower(letters), punct)]
        )
        runs = self._runs.ids_of(runs, self._of_run)
        fallback_ids = self._other_words.ids_of(
            pc.if_else(is_simple, "", words), self._of_text
        )
        return pc.binary_join_element_wise(
            runs[: len(words)], runs[len(words) :], fallback_ids, _EMPTY_IDS
        )

    def _of_run(self, run: str) -> bytes:
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(run.translate(self._byte_symbols))
            ]
        )


class _TokenCache:
    """Caches token ids by string in two flat arrays, which use a fraction of a dict's memory."""

    def __init__(self):
        self._strings = pa.array([], pa.large_string())
        self._ids = pa.array([], _EMPTY_IDS.type)

    def ids_of(self, strings: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
        if self._strings.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._strings, self._ids = self._strings[:0], self._ids[:0]
        keys = pc.dictionary_encode(strings.cast(self._strings.type))
        matches = pc.index_in(self._strings, keys.dictionary)
        cache_indices = np.full(len(keys.dictionary), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = keys.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        ids = pa.array(
            map(encode, misses.to_numpy(zero_copy_only=False)), self._ids.type
        )
        self._strings, self._ids = pa.concat_arrays(
            [self._strings, misses]
        ), pa.concat_arrays([self._ids, ids])
        return self._ids.take(cache_indices[keys.indices])


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _tokenize_batches(
    batches: Batches,
    kind: type[TextEncoder],
    definition: Broadcast,
    capacity: int,
    end_id: int,
) -> Batches:
    encoder, packed_end_id = None, _pack_ids([end_id])
    for batch in text_batches(batches, BATCH_BYTES):
        encoder = encoder or kind(definition.value)
        release_memory()
        rows = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids += packed_end_id
            for chunk_no, start in enumerate(range(0, len(ids) // ID_BYTES, capacity)):
                chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                rows.append((doc_id, chunk_no, start, len(chunk) // ID_BYTES, chunk))
        yield pa.record_batch([list(column) for column in zip(*rows)], _PIECE_SCHEMA)
