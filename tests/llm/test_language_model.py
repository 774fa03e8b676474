import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from placeflow.llm import language_model
from placeflow.llm.frames import task_count
from placeflow.llm.hash_arrays import Counts
from placeflow.llm.language_model import (
    FALLBACK_DISCOUNTS,
    load_language_model,
    score_documents,
    train_language_model,
)
from placeflow.llm.queries import language_scores
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    normalize_rows,
    tokenize,
)
from tests.support import get_test_data_dir, values


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing over word tuples."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = FALLBACK_DISCOUNTS
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                ratio = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    count
                    - (count + 1)
                    * ratio
                    * count_of_counts[count + 1]
                    / count_of_counts[count]
                    for count in (1, 2, 3)
                ]
                self.discounts[length] = (
                    estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: sum(next_word_counts.values())
            for context, next_word_counts in self.followers.items()
        }
        self.reserves = {
            context: sum(
                self.discount(context, count) for count in next_word_counts.values()
            )
            for context, next_word_counts in self.followers.items()
        }

    def grams(self, text: str) -> list[tuple]:
        tokens = ["start"] * (self.order - 1) + tokenize(text) + ["end"]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def discount(self, context: tuple, count: int) -> float:
        return count and self.discounts[len(context) + 1][min(count, 3) - 1]

    def probability(self, context: tuple, word) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context].get(word, 0)
        return (
            count
            - self.discount(context, count)
            + self.reserves[context] * lower_order_prob
        ) / self.totals[context]


def generate_zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}"
        for _ in range(rng.randint(1, 120))
    )


@pytest.mark.parametrize("order, fan_out", [(1, 256), (3, 2), (4, 256)])
def test_scores_match_reference_implementation(spark, tmp_path, order, fan_out):
    training_rows = [
        (doc_id, generate_zipf_text(doc_id)) for doc_id in range(150)
    ] + make_edge_case_rows()
    rows = training_rows + [
        (doc_id, generate_zipf_text(doc_id) + " unseen") for doc_id in range(200, 230)
    ]
    trained_model = train_language_model(
        documents(spark, training_rows), str(tmp_path / "model"), order, 6000, fan_out
    )
    model = load_language_model(spark, trained_model.folder)
    reference = ReferenceKneserNey(
        [text for _, text in normalize_rows(training_rows)], order
    )
    assert (model.tokens, model.vocabulary) == (
        reference.words.total(),
        len(reference.words),
    )
    assert model.gram_shards > 1 and model.discounts[-1] != FALLBACK_DISCOUNTS
    context = (b"w1",) * (order - 1)
    assert sum(
        reference.probability(context, word) for word in [*reference.words, "unknown"]
    ) == pytest.approx(1)

    actual = collect_by_id(score_documents(documents(spark, rows), model), rows)
    for doc_id, text in normalize_rows(rows):
        ngrams = reference.grams(text)
        counts = [reference.words[ngram[-1]] for ngram in ngrams]
        score = sum(
            math.log10(reference.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        unigram_score = sum(
            math.log10((count + 1) / (model.tokens + model.vocabulary + 1))
            for count in counts
        )
        expected = [
            doc_id,
            len(ngrams),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        ]
        assert list(actual[doc_id].values()) == pytest.approx(expected)


def test_count_aggregation_distinguishes_keys_differing_only_in_low_bits():
    keys = np.array([5, 2**63, 4, 5, 4, 5], np.uint64)
    summed = Counts(keys, [], [np.full(6, 200, np.uint8)]).summed()
    assert (summed.keys.tolist(), summed.counts[0].tolist()) == (
        [4, 5, 2**63],
        [400, 600, 200],
    )


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path / "model"))
    scores_df = score_documents(documents(spark, [(1, "a b")]), model)
    assert values(scores_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]
    with pytest.raises(ValueError, match="folder of its own"):
        train_language_model(documents(spark, []), model.folder)


def test_model_fetched_from_unmounted_storage_gives_same_scores(
    spark, tmp_path, monkeypatch
):
    docs_df = documents(
        spark, [(doc_id, generate_zipf_text(doc_id)) for doc_id in range(20)]
    )
    model = train_language_model(docs_df, str(tmp_path / "a model"), order=2)
    mounted_scores = values(score_documents(docs_df, model), "doc_id", "score")
    monkeypatch.setattr(language_model, "MOUNTED", "nothing:")
    assert values(score_documents(docs_df, model), "doc_id", "score") == mounted_scores


def test_writing_multiple_shards_per_task_gives_same_scores(spark, tmp_path):
    docs_df = documents(
        spark, [(doc_id, generate_zipf_text(doc_id)) for doc_id in range(20)]
    )
    baseline_model = train_language_model(docs_df, str(tmp_path / "whole"), order=2)
    sharded_model = train_language_model(
        docs_df,
        str(tmp_path / "divided"),
        order=2,
        grams_per_shard=baseline_model.tokens // 30,
    )
    assert sharded_model.gram_shards > task_count(docs_df, sharded_model.gram_shards)
    baseline_scores, sharded_scores = (
        values(score_documents(docs_df, model), "doc_id", "score")
        for model in (baseline_model, sharded_model)
    )
    assert baseline_scores == sharded_scores


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out_df = language_scores(spark, get_test_data_dir("sf0.01")).filter("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]
