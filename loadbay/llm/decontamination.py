"""Detect benchmark contamination in documents, even when numbers, names or units were changed.

Documents and benchmark items are converted to templates, and their token windows are joined by
hash. A Bloom filter of benchmark windows prefilters each document to candidate passages, which are
deduplicated before the join. Windows aligned with an item must then bind its slots consistently:
each item value maps to a single passage value, and distinct names map to distinct names.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loadbay.llm.arrays import find_runs, slice_batches
from loadbay.llm.bloom import BloomFilter
from loadbay.llm.documents import (
    select_texts_with_hash,
    sanitize_text,
    exclude_documents,
)
from loadbay.llm.packed import pack, unpack
from loadbay.llm.templates import NAME, WORD, Template, Tokens, Windows, lexicon_keys
from loadbay.operators.joins import skew_safe_join
from loadbay.storage import materialize
from loadbay.tasks import Batches, Output, map_batches, iter_batch_rows

_ITEM_WINDOWS_SCHEMA = (
    "item_id bigint, item_hash bigint, item_tokens int, is_whole boolean, key bigint, "
    "kinds array<int>, item_values array<bigint>, item_position int, covered array<int>"
)
_PASSAGES_SCHEMA = "doc_id bigint, text_hash bigint, first_token bigint, passage binary, template binary"
_PASSAGE_WINDOWS_SCHEMA = (
    "passage binary, key bigint, values array<bigint>, position int"
)


@dataclass(frozen=True)
class LeakRule:
    """Leak thresholds: matching windows must cover ``min_tokens`` or ``min_share`` of an item."""

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Bloom filter of benchmark window keys, plus the lengths of items matched as a whole."""

    known: BloomFilter
    size: int
    whole_lengths: list[int]

    def hits(self, template: Template) -> list[Windows]:
        window_groups = template.windows(self.size, self.whole_lengths)
        return [group.held_by(self.known) for group in window_groups]


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document passage that leaks the ``text`` of a ``benchmark`` item.

    ``item_id`` is the item with the most ``matched_tokens`` (ties go to the lowest ID), and
    ``n_items`` counts all leaked items. ``reparameterised`` is true if any slot value differs.
    Items shorter than a window match only in full. Empty and null items never match, and
    duplicate items count once.

    A match with different slot values must contain half a window of the item's literal words, or
    the whole item. An item with no literal words matches only when its slot values are identical.

    Texts are searched in full, null or empty texts have no leaks, and duplicate rows are each
    reported. Rows with a null ``doc_id`` and extra columns are ignored. Empty inputs yield no rows.
    """
    sc = documents.sparkSession.sparkContext
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    items = items.distinct().withColumn("item_hash", F.xxhash64("text"))
    lexicon = sc.broadcast(
        BloomFilter.of(map_batches(items, _extract_lexicon_keys, "key bigint"))
    )
    extract_windows = partial(_extract_item_windows, lexicon=lexicon, size=rule.window)
    item_windows = materialize(
        map_batches(items, extract_windows, _ITEM_WINDOWS_SCHEMA)
    )
    window_filter = BloomFilter.of(item_windows.select("key"))
    lengths = (
        item_windows.filter("is_whole").select("item_tokens").distinct().toArrow()[0]
    )
    index = sc.broadcast(
        _BenchmarkIndex(window_filter, rule.window, lengths.to_pylist())
    )

    prefilter = partial(_extract_passages, lexicon=lexicon, search=index)
    passages = materialize(
        map_batches(select_texts_with_hash(documents), prefilter, _PASSAGES_SCHEMA)
    )
    unique_passages = passages.select("passage", "template").distinct()
    windows = map_batches(
        unique_passages,
        partial(_extract_passage_windows, search=index),
        _PASSAGE_WINDOWS_SCHEMA,
    )
    leaks = _apply_leak_rule(windows.join(item_windows, "key"), rule)
    return skew_safe_join(passages.drop("template"), leaks, ["passage"]).drop("passage")


def build_leak_report(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document with a ``contaminated`` flag and its longest leak, if any."""
    leak_cols = ("item_id", "matched_tokens", "coverage", "reparameterised")
    longest = F.max_by(
        F.struct(*leak_cols), F.struct("matched_tokens", -F.col("first_token"))
    )
    leaks = find_leaks(documents, benchmark, rule)
    longest_leaks = leaks.groupBy("doc_id", "text_hash").agg(longest.alias("leak"))
    report = (
        select_texts_with_hash(documents)
        .drop("text")
        .join(longest_leaks, ["doc_id", "text_hash"], "left")
    )
    return report.select(
        "doc_id", F.col("leak").isNotNull().alias("contaminated"), "leak.*"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the documents in which ``find_leaks`` detects no leaks."""
    return exclude_documents(documents, find_leaks(documents, benchmark, rule))


def _apply_leak_rule(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the best-matching item and the leaked item count for each passage meeting ``rule``.

    Verbatim windows always count. Others count only if all bindings in their alignment are
    consistent.
    """

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(arrays)))

    def is_unique_by(bindings: Column, field: str) -> Column:
        return F.size(F.array_distinct(bindings[field])) == F.size(bindings)

    group_cols = ("passage", "item_id", "item_hash", "item_tokens")
    covered = F.col("covered")
    alignments = matches.groupBy(
        *group_cols, F.col("position") - F.col("item_position")
    ).agg(
        collect_union(covered).alias("covered"),
        collect_union(F.when(F.col("values") == F.col("item_values"), covered)).alias(
            "verbatim"
        ),
        collect_union(F.arrays_zip("kinds", "item_values", "values")).alias("bindings"),
    )
    names = F.filter("bindings", lambda binding: binding["kinds"] == NAME)
    is_consistent = is_unique_by(F.col("bindings"), "item_values") & is_unique_by(
        names, "values"
    )
    matched = F.when(is_consistent, F.col("covered")).otherwise(F.col("verbatim"))
    match_stats = alignments.groupBy(*group_cols).agg(
        F.size(collect_union(matched)).cast("bigint").alias("matched_tokens"),
        (
            F.size(collect_union(matched)) > F.size(collect_union(F.col("verbatim")))
        ).alias("reparameterised"),
    )
    leaks = match_stats.withColumn(
        "coverage", F.col("matched_tokens") / F.col("item_tokens")
    ).filter(
        (F.col("matched_tokens") >= rule.min_tokens)
        | (F.col("coverage") >= rule.min_share)
    )
    details = F.struct("item_id", "matched_tokens", "coverage", "reparameterised")
    best = F.min_by(details, F.struct(-F.col("matched_tokens"), "item_id", "item_hash"))
    by_passage = leaks.groupBy("passage").agg(
        best.alias("best"), F.count("*").alias("n_items")
    )
    return by_passage.select("passage", "best.*", "n_items")


def _extract_lexicon_keys(batches: Batches) -> Iterator[Output]:
    for batch in slice_batches(batches):
        yield {"key": lexicon_keys(Tokens.of(batch["text"]))}


def _deduplicate_windows(
    template: Template, groups: Iterable[Windows]
) -> dict[tuple, list[int]]:
    """Map each distinct window (size, key, slot kinds, slot values) to its positions.

    Duplicate windows are joined once to avoid a many-to-many join explosion on repetitive text.
    """
    kinds = template.kinds.tolist()
    values = template.values.tolist()
    windows = {}
    for group in groups:
        for position, key in zip(group.positions.tolist(), group.keys.tolist()):
            span = range(position, position + group.size)
            slots = [i for i in span if kinds[i] != WORD]
            bindings = tuple(kinds[slot] for slot in slots), tuple(
                values[slot] for slot in slots
            )
            windows.setdefault((group.size, key, *bindings), []).append(position)
    return windows


def _extract_item_windows(
    batches: Batches, lexicon: Broadcast, size: int
) -> Iterator[Output]:
    for batch in slice_batches(batches):
        tokens = Tokens.of(batch["text"])
        templates = Template.of(tokens, lexicon.value)
        item_keys = iter_batch_rows(batch.select(["item_id", "item_hash"]))
        for item_key, (start, end) in zip(item_keys, pairwise(tokens.offsets.tolist())):
            template = templates[start:end]
            is_whole = template.is_searched_whole(size)
            windows = template.windows(size, [len(template)] if is_whole else [])
            item = *item_key, len(template), is_whole
            yield [
                (
                    *item,
                    *window,
                    positions[0],
                    np.unique(np.add.outer(positions, np.arange(length))),
                )
                for (length, *window), positions in _deduplicate_windows(
                    template, windows
                ).items()
            ]


def _extract_passages(
    batches: Batches, lexicon: Broadcast, search: Broadcast
) -> Iterator[Output]:
    for batch in slice_batches(batches):
        tokens = Tokens.of(batch["text"])
        templates = Template.of(tokens, lexicon.value)
        doc_keys = list(iter_batch_rows(batch.select(["doc_id", "text_hash"])))
        passages = []
        for row, start, end in _find_candidate_spans(
            templates, tokens.offsets, search.value
        ):
            packed = pack(templates.kinds[start:end], templates.values[start:end])
            first_token = int(start - tokens.offsets[row])
            passages.append(
                (*doc_keys[row], first_token, xxh3_128_digest(packed), packed)
            )
        yield passages


def _find_candidate_spans(
    templates: Template, offsets: np.ndarray, search: _BenchmarkIndex
) -> Iterator[tuple[int, int, int]]:
    """Merge windows that pass the Bloom filter into spans, allowing gaps of a few changed words."""
    spans = np.hstack([(hits.firsts, hits.ends) for hits in search.hits(templates)])
    starts, ends = spans[:, np.argsort(spans[0])]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = ends <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = np.maximum.accumulate(ends[in_bounds])
    is_new_span = (np.diff(rows, prepend=-1) > 0) | (
        starts - np.roll(ends, 1) > 2 * search.size
    )
    for start, end in find_runs(np.cumsum(is_new_span)):
        yield rows[start], starts[start], ends[end - 1]


def _extract_passage_windows(batches: Batches, search: Broadcast) -> Iterator[Output]:
    for batch in slice_batches(batches, "template", 2**18):
        templates = (
            (passage, Template(*unpack(packed)))
            for passage, packed in iter_batch_rows(batch)
        )
        yield [
            (passage, key, values, positions[0])
            for passage, template in templates
            for (_, key, _, values), positions in _deduplicate_windows(
                template, search.value.hits(template)
            ).items()
        ]
