import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placeflow.llm.batches import text_batches
from placeflow.llm.words import split_words
from tests.llm.corpus import tokenize

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\t", "\r\n", "a", "A", "\0", "é", "\x1c", "abcdefgh", "z" * 47]
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_hashes_match_iff_words_are_equal(texts):
    result = split_words(pa.array([text.encode() for text in texts]))
    words = [word for text in texts for word in tokenize(text)]
    assert list(result.bounds[1:] - result.bounds[:-1]) == [
        len(tokenize(text)) for text in texts
    ]
    assert list(result.sizes) == list(map(len, words))
    assert (
        len(set(zip(words, result.hashes)))
        == len(set(words))
        == len(set(result.hashes))
    )


def test_splits_batches_by_size_without_dropping_rows():
    texts = [b"aaaa", b"", b"bbbbbb", b"c" * 50, b"d"]
    batches = [
        batch["text"].to_pylist()
        for batch in text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert batches == [texts[:3], texts[3:4], texts[4:]]
