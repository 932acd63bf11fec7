"""Score texts with a hierarchical Pitman-Yor bigram model trained on the corpus."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.arrays import group_indices, lengths_to_offsets, slice_batches
from loadbay.llm.bigrams import ShardLayout, fibonacci_hash
from loadbay.llm.documents import sanitize_text
from loadbay.llm.franchise import HierarchicalPitmanYor, GibbsSweep
from loadbay.llm.packed import pack, unpack
from loadbay.llm.pitman_yor import Prior
from loadbay.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from loadbay.storage import materialize, new_run_folder, scratch_folder
from loadbay.tasks import Batches, Output, map_batches

_BLOCKS_SCHEMA = "task int, arrays binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def score_documents(
    documents: DataFrame,
    is_training: Column,
    prior: Prior | None = None,
    burn_in: int = 5,
    samples: int = 3,
    tokens_per_shard: int = 3_000_000,
    seed: int = 0,
) -> DataFrame:
    """Train on all documents where ``is_training`` is true, then score every document.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. Words
    are identified by 63-bit hashes. ``score`` is the text's log10 probability, with each token's
    probability averaged over ``samples`` Gibbs samples, and ``perplexity`` is per token.
    ``base_score`` is the log10 probability under an add-one smoothed unigram model, and
    ``n_known`` counts the tokens seen in training.

    An empty or null text contains only the end token. Rows that share a ``doc_id`` are scored as
    parts of one document. With no training data, every token maps to the unknown word and scores
    0. Texts are not truncated, and a null ``is_training`` is treated as false. Rows with a null id
    and extra columns are ignored. Empty input returns no rows.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError("at least one seating must be sampled")
    spark = documents.sparkSession
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
    )
    folder = new_run_folder(spark, "language-model")
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS), scratch_folder(
        folder
    ) as state_dir:
        layout = spark.sparkContext.broadcast(
            ShardLayout.measure(texts, tokens_per_shard)
        )
        model = HierarchicalPitmanYor(str(state_dir), layout.value.shards, seed)
        shard_loads = model.open(texts.drop("doc_id"), layout)
        sweeps = model.sample(spark, burn_in, samples, prior)

        # Mitigate skew: split a shard with a very frequent bigram across tasks by document.
        first_tasks = lengths_to_offsets(
            np.maximum(1, np.round(shard_loads / max(shard_loads.mean(), 1)))
        )
        route = partial(_route_tokens, layout=layout, first_tasks=first_tasks)
        tokens = map_batches(texts.drop("is_training"), route, _BLOCKS_SCHEMA)
        score = partial(
            _score_tokens, model=model, sweeps=sweeps, first_tasks=first_tasks
        )
        partial_scores = map_batches(
            tokens.repartitionById(int(first_tasks[-1]), "task"), score, _BLOCKS_SCHEMA
        )
        totals = map_batches(
            partial_scores.repartitionById(model.shards, "task"),
            _sum_partial_scores,
            _SCORES_SCHEMA,
        )
        scores = materialize(totals, folder / "scores")
    return scores.withColumns(
        {
            "train_tokens": F.lit(sweeps[-1].train_tokens).cast("bigint"),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
        }
    )


def _route_tokens(
    batches: Batches, layout: Broadcast, first_tasks: np.ndarray
) -> Iterator[Output]:
    task_counts = np.diff(first_tasks)
    for batch in slice_batches(batches):
        tokens = layout.value.read(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        row_idx = np.repeat(np.arange(len(batch), dtype=np.int32), tokens.lengths)
        shard = layout.value.shard_of(tokens.keys, tokens.context, tokens.word)
        tasks = (
            first_tasks[shard]
            + fibonacci_hash(doc_ids, 2**30)[row_idx] % task_counts[shard]
        )
        blocks = []
        for task, indices in group_indices(tasks):
            doc_starts = np.flatnonzero(np.diff(row_idx[indices], prepend=-1))
            bigrams = (
                tokens.keys[tokens.context[indices]],
                tokens.keys[tokens.word[indices]],
            )
            lengths = np.diff(doc_starts, append=len(indices))
            blocks.append(
                (task, pack(doc_ids[row_idx[indices[doc_starts]]], lengths, *bigrams))
            )
        yield blocks


def _score_tokens(
    batches: Batches,
    model: HierarchicalPitmanYor,
    sweeps: Sequence[GibbsSweep],
    first_tasks: np.ndarray,
) -> Iterator[Output]:
    """Yield this shard's partial sums per document, packed for the final aggregation tasks."""
    shard = (
        int(np.searchsorted(first_tasks, TaskContext.get().partitionId(), side="right"))
        - 1
    )
    dishes = model.dishes(shard)
    counts = model.word_counts(shard, dishes)
    base_scores = np.log10(
        (counts + 1) / (sweeps[-1].train_tokens + sweeps[-1].vocabulary + 1)
    )
    scores = np.log10(model.predict(shard, dishes, sweeps))
    contexts = pd.Index(dishes.context_keys)
    words = pd.Index(dishes.word_keys)
    bigrams = pd.Index(dishes.context.astype(np.int64) * len(words) + dishes.word)
    for batch in slice_batches(batches, "arrays", 2**22):
        blocks = map(unpack, batch["arrays"].to_pylist())
        doc_ids, lengths, context_keys, word_keys = map(np.concatenate, zip(*blocks))
        word_idx, doc_starts = (
            words.get_indexer(word_keys),
            lengths_to_offsets(lengths)[:-1],
        )
        bigram_idx = bigrams.get_indexer(
            contexts.get_indexer(context_keys) * len(words) + word_idx
        )
        if min(word_idx.min(), bigram_idx.min()) < 0:
            raise RuntimeError("the documents changed between learning and scoring")
        token_metrics = (
            (counts[word_idx] > 0).astype(np.int64),
            base_scores[word_idx],
            scores[bigram_idx],
        )
        columns = [
            doc_ids,
            lengths,
            *(np.add.reduceat(values, doc_starts) for values in token_metrics),
        ]
        tasks = group_indices(fibonacci_hash(doc_ids, model.shards))
        yield [
            (task, pack(*(column[indices] for column in columns)))
            for task, indices in tasks
        ]


def _sum_partial_scores(batches: Batches) -> Iterator[Output]:
    totals: list[list[np.ndarray]] = []
    for batch in slice_batches(batches, "arrays"):
        blocks = [*totals, *map(unpack, batch["arrays"].to_pylist())]
        doc_ids, *metrics = map(np.concatenate, zip(*blocks))
        doc_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
        totals = [
            [
                doc_ids,
                *(
                    np.bincount(doc_idx, metric).astype(metric.dtype)
                    for metric in metrics
                ),
            ]
        ]
    for columns in totals:
        yield dict(
            zip(("doc_id", "n_tokens", "n_known", "base_score", "score"), columns)
        )
