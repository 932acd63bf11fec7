import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadbay.llm.bigrams import ShardLayout
from loadbay.llm.franchise import ROOT_PRIOR, HierarchicalPitmanYor
from loadbay.llm.lm_scoring import score_documents
from loadbay.llm.pitman_yor import (
    Prior,
    sample_table_weights,
    sample_table_counts,
    table_odds,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_words,
    documents,
    documents_with_ids,
    table,
)

BOUNDARY_TOKEN = " "
PRIOR = Prior(0.6, 2.0)


class Restaurant:
    """Reference Chinese restaurant process that seats customers one at a time at explicit tables."""

    def __init__(
        self,
        prior: Prior,
        parent: "Restaurant | None",
        vocab_size: int,
        rng: random.Random,
    ):
        self.prior = prior
        self.parent = parent
        self.dishes = vocab_size
        self.rng = rng
        self.tables = defaultdict(list)
        self.all_tables = 0
        self.all_customers = 0

    def odds(self, dish: str) -> list[float]:
        base_prob = self.parent.chance(dish) if self.parent else 1 / self.dishes
        new_table_weight = (
            self.prior.strength + self.prior.discount * self.all_tables
        ) * base_prob
        return [
            *(size - self.prior.discount for size in self.tables[dish]),
            new_table_weight,
        ]

    def chance(self, dish: str) -> float:
        return sum(self.odds(dish)) / (self.prior.strength + self.all_customers)

    def seat(self, dish: str) -> None:
        tables = self.tables[dish]
        (table_index,) = self.rng.choices(range(len(tables) + 1), self.odds(dish))
        if table_index == len(tables):
            tables.append(0)
            self.all_tables += 1
            if self.parent:
                self.parent.seat(dish)
        tables[table_index] += 1
        self.all_customers += 1

    def unseat(self, dish: str) -> None:
        tables = self.tables[dish]
        (table_index,) = self.rng.choices(range(len(tables)), tables)
        tables[table_index] -= 1
        self.all_customers -= 1
        if not tables[table_index]:
            del tables[table_index]
            self.all_tables -= 1
            if self.parent:
                self.parent.unseat(dish)


def generate_markov_texts(count: int) -> list[tuple[int, str]]:
    """Generate texts where each word favours a few successors and "w0" is a third of all tokens."""
    rng, rows = random.Random(6), []
    for doc_id in range(count):
        words = [rng.randrange(60)]
        while len(words) < 30:
            words.append(rng.choice([0, words[-1] * 7 % 60 + 1, rng.randrange(60)]))
        rows.append((doc_id, " ".join(f"w{word}" for word in words)))
    return rows


def bigrams(text: str) -> list[tuple[str, str]]:
    return list(pairwise([BOUNDARY_TOKEN, *ascii_words(text), BOUNDARY_TOKEN]))


def test_table_count_sampler_matches_per_customer_sampler():
    rng = np.random.default_rng(0)
    customer_counts = np.array([40, 9, 2, 1])
    restaurant = Restaurant(PRIOR, None, 5, random.Random(0))
    customers = np.repeat(np.arange(4), customer_counts).tolist()
    for dish in customers:
        restaurant.seat(dish)
    table_counts = np.ones(4, int)
    actual = []
    expected = []
    for _ in range(3000):
        weight = sample_table_weights(table_counts.sum(), PRIOR, rng) / 5
        actual.append(
            table_counts := sample_table_counts(
                customer_counts, np.full(4, weight), PRIOR.discount, rng
            )
        )
        for dish in customers:
            restaurant.unseat(dish)
            restaurant.seat(dish)
        expected.append([len(restaurant.tables[dish]) for dish in range(4)])
    assert np.mean(actual, axis=0) == pytest.approx(np.mean(expected, axis=0), rel=0.06)


@pytest.mark.parametrize("weight", [1e-9, 0.5, 30, 900, 1e5])
@pytest.mark.parametrize("discount", [0.5, 0.9])
def test_samples_for_large_counts_match_exact_distribution(weight, discount):
    odds = table_odds(400, np.array([weight]), discount)[:, 0]
    table_counts = np.arange(1, 401)
    mean = np.average(table_counts, weights=odds)
    std = np.average((table_counts - mean) ** 2, weights=odds) ** 0.5
    rng = np.random.default_rng(0)
    samples = sample_table_counts(
        np.full(20_000, 400), np.full(20_000, weight), discount, rng
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.2)


def test_holdout_perplexity_matches_reference_sampler(spark):
    rows = generate_markov_texts(120)
    rng = random.Random(1)
    train_bigrams = [
        pair for doc_id, text in rows if doc_id % 4 for pair in bigrams(text)
    ]
    holdout_bigrams = [
        pair for doc_id, text in rows if not doc_id % 4 for pair in bigrams(text)
    ]
    root = Restaurant(
        ROOT_PRIOR, None, len({word for _, word in train_bigrams}) + 1, rng
    )
    contexts = defaultdict(lambda: Restaurant(PRIOR, root, 0, rng))
    probs = []
    for context, word in train_bigrams:
        contexts[context].seat(word)
    for _ in range(20):
        for context, word in train_bigrams:
            contexts[context].unseat(word)
            contexts[context].seat(word)
        probs.append(
            [contexts[context].chance(word) for context, word in holdout_bigrams]
        )
    is_training = F.col("doc_id") % 4 > 0
    scores_df = score_documents(
        documents(spark, rows), is_training, PRIOR, 2, 2, tokens_per_shard=700
    )
    holdout_totals = (
        scores_df.filter(~is_training).agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert holdout_totals[0] == pytest.approx(
        np.log10(np.mean(probs[10:], axis=0)).sum(), rel=0.005
    )
    assert holdout_totals[0] > holdout_totals[1]


def test_probabilities_sum_to_one_for_context_split_across_shards(spark, folder):
    next_words = [f"w{word}" for word in range(61)] + ["unknown", ""]
    rows = [(text, True) for _, text in generate_markov_texts(120)]
    rows += [(f"w0 {word}", False) for word in next_words]
    texts_df = table(spark, rows, "text string, is_training boolean").select(
        "text", "is_training"
    )
    layout = ShardLayout.measure(texts_df, tokens_per_shard=700)
    model = HierarchicalPitmanYor(str(folder), layout.shards, seed=0)
    model.open(texts_df, spark.sparkContext.broadcast(layout))
    sweeps = model.sample(spark, burn_in=0, samples=2, prior=PRIOR)
    shard_probs = []
    context_key = layout.read(pa.array(["w0"])).keys[0]
    for shard in range(layout.shards):
        dishes = model.dishes(shard)
        context_mask = dishes.context_keys[dishes.context] == context_key
        shard_probs.append(model.predict(shard, dishes, sweeps)[context_mask])
    assert sum(len(probs) > 0 for probs in shard_probs) > 3
    assert np.concatenate(shard_probs).sum() == pytest.approx(1)


def test_counts_and_base_scores_are_exact(spark):
    rows = [*generate_markov_texts(60), (100, "w1 unknown W2"), *EDGE_CASE_DOCUMENTS]
    train_counts = Counter(
        w for n, text in documents_with_ids(rows) if n % 5 for _, w in bigrams(text)
    )
    corpus_df = documents(spark, rows)
    scores_df = score_documents(
        corpus_df, F.col("doc_id") % 5 != 0, None, 2, 1, tokens_per_shard=15_000
    )

    counts_by_doc = defaultdict(list)
    total = train_counts.total()
    for doc_id, text in documents_with_ids(rows):
        counts_by_doc[doc_id] += [train_counts[word] for _, word in bigrams(text)]
    scores_by_doc = {row.doc_id: row for row in scores_df.collect()}
    assert scores_by_doc.keys() == counts_by_doc.keys()
    for doc_id, token_counts in counts_by_doc.items():
        row = scores_by_doc[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == total
        expected_base_score = sum(
            math.log10((count + 1) / (total + len(train_counts) + 1))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(expected_base_score)
        assert -math.inf < row.score < 0
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(token_counts)))


@pytest.mark.parametrize("rows", [[], [(1, "never learned"), (2, None)]])
def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, rows):
    scores_df = score_documents(
        documents(spark, rows), F.lit(None), burn_in=1, samples=1
    )
    assert collect_sorted_rows(
        scores_df, "doc_id", "n_known", "train_tokens", "base_score", "score"
    ) == [(doc_id, 0, 0, 0.0, 0.0) for doc_id, _ in rows]
