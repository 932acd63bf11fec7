"""Sharded hierarchical Pitman-Yor bigram model, fitted by Gibbs sampling in a series of Spark jobs.

In the Chinese restaurant franchise representation, each context has a restaurant whose tables each
send a customer to a shared root restaurant. Bigrams (dishes) are partitioned across shards. The
only cross-shard dependencies are sums by key: per word for the root, and per context for contexts
split across shards. Reducers (hubs) own these sums and the root's dishes. In each sweep, the shards
resample their table counts, then the reducers aggregate them and resample the root's.

All state is stored in files on shared storage and is deterministic given the input and the seed,
so task retries are idempotent.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.files import read_file, write_file
from loadbay.llm.arrays import group_indices, lengths_to_offsets, slice_batches
from loadbay.llm.bigrams import fibonacci_hash
from loadbay.llm.packed import pack, unpack
from loadbay.llm.pitman_yor import (
    Prior,
    Seating,
    sample_table_weights,
    sample_table_counts,
)
from loadbay.tasks import Batches, Output, iter_rows, map_batches, iter_batch_rows

ROOT_PRIOR = Prior(0.5, 1.0)
INITIAL_PRIOR = Prior(0.8, 10.0)
CANDIDATE_PRIORS = tuple(
    Prior(*values)
    for values in product((0.5, 0.7, 0.8, 0.9), (0.3, 3.0, 30.0, 300.0, 3000.0))
)

_CONTEXT_FLAG = np.uint64(1 << 62)
_SHARDS_PER_HUB = 4
_PAIRS_PER_STEP = 2**15
_MESSAGES_SCHEMA = "target int, sender int, arrays binary"


@dataclass(frozen=True)
class GibbsSweep:
    """One Gibbs sweep over the whole hierarchy, with the root restaurant's totals."""

    number: int
    prior: Prior
    root_customers: int = 0
    root_tables: int = 0
    train_tokens: int = 0
    vocabulary: int = 0


@dataclass(frozen=True)
class BigramShard:
    """One shard's bigrams, with its context keys, word keys and the indices of split contexts.

    Bigrams that occur only outside the training set have a customer count of zero.
    """

    context_keys: np.ndarray
    word_keys: np.ndarray
    split: np.ndarray
    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray

    def shared_keys(self) -> np.ndarray:
        return np.concatenate(
            [self.word_keys, self.context_keys[self.split] | _CONTEXT_FLAG]
        )

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Return this shard's partial sum for each key in ``shared_keys``."""
        return np.concatenate(
            [
                _sum_by_index(self.word, counts),
                _sum_by_index(self.context, counts)[self.split],
            ]
        )

    def by_context(self, counts: np.ndarray, global_sums: np.ndarray) -> np.ndarray:
        totals = _sum_by_index(self.context, counts)
        totals[self.split] = global_sums[len(self.word_keys) :]
        return totals


@dataclass(frozen=True)
class HierarchicalPitmanYor:
    folder: str
    shards: int
    seed: int

    @property
    def hubs(self) -> int:
        return -(-self.shards // _SHARDS_PER_HUB)

    def open(self, texts: DataFrame, layout: Broadcast) -> np.ndarray:
        """Count and save the bigrams of all texts by shard, and return each shard's token count."""
        partial_counts = map_batches(
            texts, partial(_count_pairs, layout=layout), _MESSAGES_SCHEMA
        )
        shards = partial_counts.repartitionById(self.shards, "target")
        token_counts = np.zeros(self.shards, np.int64)
        for shard, tokens in map_batches(
            shards, self._lay_out, "shard int, n bigint"
        ).collect():
            token_counts[shard] = tokens
        return token_counts

    def sample(
        self, spark: SparkSession, burn_in: int, samples: int, prior: Prior | None
    ) -> list:
        """Run the Gibbs sampler and return the sweeps after burn-in.

        If ``prior`` is None, the candidate with the highest leave-one-out likelihood on the
        training tokens is selected after the first sweep, and again halfway through burn-in.
        """
        sweeps = [self._sweep(spark, None, prior or INITIAL_PRIOR)]
        for iteration in range(burn_in + samples):
            last = sweeps[-1]
            should_tune = prior is None and iteration in (1, (burn_in + 1) // 2)
            next_prior = self._best_prior(spark, last) if should_tune else last.prior
            sweeps.append(self._sweep(spark, last, next_prior))
        return sweeps[-samples:]

    def dishes(self, shard: int) -> BigramShard:
        return BigramShard(*self._load("dishes", shard))

    def word_counts(self, shard: int, bigrams: BigramShard) -> np.ndarray:
        """Return the frequency of each of the shard's words across the whole training set."""
        return self._load("tokens", shard)[0][: len(bigrams.word_keys)]

    def predict(
        self, shard: int, bigrams: BigramShard, sweeps: Sequence[GibbsSweep]
    ) -> np.ndarray:
        """Return P(word | context) for each bigram, averaged over ``sweeps``."""
        total = np.zeros(len(bigrams.word))
        for sweep in sweeps:
            for chunk, seating, _ in self._seatings(shard, bigrams, sweep):
                total[chunk] += seating.predict(sweep.prior)
        return total / len(sweeps)

    def _sweep(
        self, spark: SparkSession, last: GibbsSweep | None, prior: Prior
    ) -> GibbsSweep:
        sweep = GibbsSweep(last.number + 1 if last else 0, prior)
        partial_sums = self._in_shards(
            spark, partial(self._seat, last=last, sweep=sweep), _MESSAGES_SCHEMA
        )
        aggregate = partial(self._add_up, last=last, sweep=sweep)
        by_reducer = partial_sums.repartitionById(self.hubs, "target")
        sums = map_batches(
            by_reducer, aggregate, f"{_MESSAGES_SCHEMA}, totals array<bigint>"
        )
        save_sums = partial(self._take_sums, sweep=sweep)
        by_shard = sums.repartitionById(self.shards, "target")
        subtotals = map_batches(by_shard, save_sums, "totals array<bigint>").collect()
        return GibbsSweep(
            sweep.number, prior, *map(sum, zip(*(row.totals for row in subtotals)))
        )

    def _best_prior(self, spark: SparkSession, sweep: GibbsSweep) -> Prior:
        scores = self._in_shards(
            spark, partial(self._fit, sweep=sweep), "candidate int, fit double"
        )
        best = (
            scores.groupBy("candidate")
            .sum("fit")
            .orderBy(F.desc("sum(fit)"), "candidate")
            .first()
        )
        return CANDIDATE_PRIORS[best.candidate]

    def _in_shards(
        self,
        spark: SparkSession,
        shard_fn: Callable[[int], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        def run(batches: Batches) -> Iterator[Output]:
            for (shard,) in iter_rows(batches):
                yield list(shard_fn(shard))

        return map_batches(
            spark.range(self.shards, numPartitions=self.shards), run, schema
        )

    def _lay_out(self, batches: Batches) -> Iterator[Output]:
        shard = TaskContext.get().partitionId()
        empty = [
            np.empty(0, dtype) for dtype in (np.uint64, np.uint64, np.uint32, np.uint32)
        ]
        contexts, words, customers, tokens = zip(
            empty, *(a for _, a in _unpack_messages(batches))
        )
        context_keys, context_idx = _factorize(np.concatenate(contexts))
        word_keys, word_idx = _factorize(np.concatenate(words))
        pairs, pair_idx = _factorize(context_idx.astype(np.int64) << 32 | word_idx)
        # The sender flags split contexts. Their keys are ranks, so the flag bit is otherwise unused.
        split = np.flatnonzero(context_keys >> np.uint64(62) == 1)
        context_keys[split] ^= _CONTEXT_FLAG
        indices = (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
        customer_counts = _sum_by_index(pair_idx, np.concatenate(customers))
        self._save(
            "dishes", shard, context_keys, word_keys, split, *indices, customer_counts
        )
        yield [(shard, sum(int(counts.sum()) for counts in tokens))]

    def _seat(
        self, shard: int, last: GibbsSweep | None, sweep: GibbsSweep
    ) -> Iterator[tuple]:
        """Resample the shard's table counts and emit partial sums to the reducers.

        The first sweep assigns one table per training bigram and also sends keys and token counts.
        """
        bigrams = self.dishes(shard)
        keys = bigrams.shared_keys()
        tables = np.minimum(bigrams.customers, 1)
        if last:
            rng = np.random.default_rng([self.seed, sweep.number, 0, shard])
            _, context_tables, root = self._state(shard, bigrams, last)
            repeated = np.flatnonzero(bigrams.customers > 1)
            weights = sample_table_weights(context_tables, sweep.prior, rng)[
                bigrams.context[repeated]
            ]
            weights *= root.predict(ROOT_PRIOR)[bigrams.word[repeated]]
            tables[repeated] = sample_table_counts(
                bigrams.customers[repeated], weights, sweep.prior.discount, rng
            )
        self._save(f"tables-{sweep.number}", shard, tables)
        arrays = [
            bigrams.share(tables),
            *([] if last else [bigrams.share(bigrams.customers), keys]),
        ]
        for reducer, indices in group_indices(fibonacci_hash(keys, self.hubs)):
            yield reducer, shard, pack(*(array[indices] for array in arrays))

    def _add_up(
        self, batches: Batches, last: GibbsSweep | None, sweep: GibbsSweep
    ) -> Iterator[Output]:
        reducer = TaskContext.get().partitionId()
        if not (messages := _unpack_messages(batches)):
            return
        columns = [
            np.concatenate(column)
            for column in zip(*(arrays for _, arrays in messages))
        ]
        if last:
            key_idx, is_word, tokens = self._load("hub", reducer)
        else:
            keys, key_idx = _factorize(columns[2])
            is_word, tokens = keys >> np.uint64(62) != 1, _sum_by_index(
                key_idx, columns[1]
            )
            self._save("hub", reducer, key_idx, is_word, tokens)
        sums = _sum_by_index(key_idx, columns[0])
        root_tables = self._seat_root(reducer, sums * is_word, last)
        key_stats = sums, root_tables, tokens, tokens > 0
        totals = [int(counts[is_word].sum()) for counts in key_stats]
        results = [sums, root_tables, *([] if last else [tokens])]
        indices_by_shard = np.split(
            key_idx,
            lengths_to_offsets([len(arrays[0]) for _, arrays in messages])[1:-1],
        )
        for (shard, _), indices in zip(messages, indices_by_shard):
            yield [
                (shard, reducer, pack(*(result[indices] for result in results)), totals)
            ]
            totals = None

    def _seat_root(
        self, reducer: int, customers: np.ndarray, last: GibbsSweep | None
    ) -> np.ndarray:
        if not last:
            return np.minimum(customers, 1)
        shared_rng = np.random.default_rng([self.seed, last.number, 1])
        weight = sample_table_weights(last.root_tables, ROOT_PRIOR, shared_rng)
        weights = np.full(len(customers), weight / (last.vocabulary + 1))
        rng = np.random.default_rng([self.seed, last.number, 2, reducer])
        return sample_table_counts(customers, weights, ROOT_PRIOR.discount, rng)

    def _take_sums(self, batches: Batches, sweep: GibbsSweep) -> Iterator[Output]:
        """Save the global sums and forward the totals, which each reducer sends to one shard."""
        shard = TaskContext.get().partitionId()
        batches = list(batches)
        keys = self.dishes(shard).shared_keys()
        indices_by_reducer = dict(group_indices(fibonacci_hash(keys, self.hubs)))
        columns = np.zeros((3, len(keys)), np.int64)
        for reducer, arrays in _unpack_messages(batches):
            columns[: len(arrays), indices_by_reducer[reducer]] = arrays
        self._save(f"sums-{sweep.number}", shard, *columns[:2])
        if sweep.number == 0:
            self._save("tokens", shard, columns[2])
        for batch in batches:
            yield {"totals": batch["totals"].drop_null()}

    def _fit(self, shard: int, sweep: GibbsSweep) -> Iterator[tuple]:
        """Score candidate priors by leave-one-out log likelihood on the shard's training tokens."""
        scores = np.zeros(len(CANDIDATE_PRIORS))
        for _, seating, root in self._seatings(shard, self.dishes(shard), sweep):
            removed_tables = seating.tables / np.maximum(seating.customers, 1)
            parent_probs = root.less(removed_tables, root.parent).predict(ROOT_PRIOR)
            loo_seating = seating.less(np.minimum(seating.customers, 1.0), parent_probs)
            # Single precision is enough to rank the candidates, at a third of the cost.
            loo_f32 = Seating(
                *(array.astype(np.float32) for array in vars(loo_seating).values())
            )
            weights = seating.customers.astype(np.float32)
            scores += [
                np.log(loo_f32.predict(prior)) @ weights for prior in CANDIDATE_PRIORS
            ]
        return enumerate(scores.tolist())

    def _state(self, shard: int, bigrams: BigramShard, sweep: GibbsSweep) -> tuple:
        """Load the table counts per bigram and per context, and the root seating per word."""
        (tables,) = self._load(f"tables-{sweep.number}", shard)
        sums, root_tables = self._load(f"sums-{sweep.number}", shard)
        uniform_prob = 1 / (sweep.vocabulary + 1)
        root = Seating(
            sums, root_tables, sweep.root_customers, sweep.root_tables, uniform_prob
        )
        return tables, bigrams.by_context(tables, sums), root

    def _seatings(
        self, shard: int, bigrams: BigramShard, sweep: GibbsSweep
    ) -> Iterator[tuple[slice, Seating, Seating]]:
        """Yield the slice, context seating and root seating for each chunk of bigrams."""
        tables, context_tables, root = self._state(shard, bigrams, sweep)
        context_customers = bigrams.by_context(
            bigrams.customers, *self._load("tokens", shard)
        )
        for start in range(0, len(tables), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            context = bigrams.context[chunk]
            word = bigrams.word[chunk]
            root_counts = (
                root.customers[word],
                root.tables[word],
                root.all_customers,
                root.all_tables,
            )
            parent = Seating(*root_counts, root.parent)
            totals = context_customers[context], context_tables[context]
            seating = Seating(
                bigrams.customers[chunk],
                tables[chunk],
                *totals,
                parent.predict(ROOT_PRIOR),
            )
            yield chunk, seating, parent

    def _save(self, kind: str, partition_id: int, *arrays: np.ndarray) -> None:
        write_file(f"{self.folder}/{kind}/{partition_id}", pack(*arrays))

    def _load(self, kind: str, partition_id: int) -> list[np.ndarray]:
        return unpack(read_file(f"{self.folder}/{kind}/{partition_id}"))


def _count_pairs(batches: Batches, layout: Broadcast) -> Iterator[Output]:
    """Pre-aggregate bigram counts per input slice so that frequent bigrams do not skew a shard."""
    for batch in slice_batches(batches):
        tokens = layout.value.read(batch["text"])
        is_training = np.repeat(batch["is_training"].to_numpy(False), tokens.lengths)
        sorted_pairs = np.sort(
            tokens.context.astype(np.int64) << 32 | tokens.word << 1 | is_training
        )
        starts = np.flatnonzero(np.diff(sorted_pairs >> 1, prepend=-1))
        customers = np.add.reduceat(sorted_pairs & 1, starts).astype(np.uint32)
        occurrences = np.diff(starts, append=len(sorted_pairs)).astype(np.uint32)
        context = sorted_pairs[starts] >> 32
        word = (sorted_pairs[starts] & 0xFFFFFFFF) >> 1
        flagged_keys = tokens.keys | _CONTEXT_FLAG * (
            layout.value.ways_of(tokens.keys) > 1
        )
        columns = flagged_keys[context], tokens.keys[word], customers, occurrences
        shards = group_indices(layout.value.shard_of(tokens.keys, context, word))
        yield [
            (shard, 0, pack(*(c[indices] for c in columns)))
            for shard, indices in shards
        ]


def _unpack_messages(batches: Batches) -> list[tuple[int, list[np.ndarray]]]:
    rows = chain.from_iterable(
        iter_batch_rows(batch.select(["sender", "arrays"])) for batch in batches
    )
    return [(sender, unpack(arrays)) for sender, arrays in sorted(rows)]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each input key's index into them."""
    unique_keys, indices = np.unique(keys, return_inverse=True)
    return unique_keys, indices.astype(np.int32)


def _sum_by_index(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.zeros(indices.max(initial=-1) + 1, np.int64)
    np.add.at(sums, indices, counts.astype(np.int64, copy=False))
    return sums
