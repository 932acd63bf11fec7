"""Detect credentials in text by classifying high-recall regex matches with a random forest.

The classifier is trained on labelled findings to reject false positives such as hashes,
identifiers, long words and placeholders. A finding consists of a ``value``, the text ``before`` and
``after`` it, and a ``path``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.arrays import slice_batches, split_words
from loadbay.llm.documents import select_texts, sanitize_text
from loadbay.llm.secret_features import (
    CONTEXT_CHARS,
    Dictionary,
    find_candidate_spans,
    extract_features,
)
from loadbay.storage import materialize, new_run_folder
from loadbay.tasks import Batches, Output, iter_rows, map_batches, iter_batch_rows

FINDING_COLUMNS = ("value", "before", "after", "path")

_CANDIDATES_PER_OUTPUT = 10_000
_SLICES_PER_AGGREGATION = 8


def get_common_words(documents: DataFrame, size: int = 20_000) -> tuple[str, ...]:
    """Return the ``size`` most frequent words of 4 to 15 ASCII letters in the corpus, lowercased."""
    partial_counts = map_batches(
        select_texts(documents).select("text"), _count_words, "word string, n bigint"
    )
    top_words = (
        partial_counts.groupBy("word")
        .sum("n")
        .orderBy(F.desc("sum(n)"), "word")
        .limit(size)
    )
    return tuple(top_words.toArrow()["word"].to_pylist())


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one finding per candidate, with ``doc_id`` and a 0-based ``start`` in code points."""
    sanitized_documents = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        sanitize_text(path_column).alias("path"),
    )
    finding_schema = ", ".join(f"{name} string" for name in FINDING_COLUMNS)
    return map_batches(
        sanitized_documents,
        _extract_candidates,
        f"doc_id bigint, start bigint, {finding_schema}",
    )


@dataclass(frozen=True)
class SecretFilter:
    words: tuple[str, ...]
    forest: RandomForestClassificationModel | None

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        words: tuple[str, ...],
        max_findings: int = 20_000,
        num_trees: int = 40,
        max_depth: int = 10,
    ) -> "SecretFilter":
        """Train on findings with a boolean ``is_secret`` label, ignoring null labels and duplicates.

        Samples at most ``max_findings`` rows by hash, up to half of that per class. If either class
        has no examples, no model is fitted and the filter treats every candidate as a secret.
        """
        columns = (sanitize_text(name).alias(name) for name in FINDING_COLUMNS)
        labelled = findings.select(
            *columns, F.col("is_secret").cast("double")
        ).distinct()
        sorted_by_hash = labelled.orderBy(F.xxhash64(*FINDING_COLUMNS))
        class_samples = (
            sorted_by_hash.filter(f"is_secret = {label}").limit(max_findings // 2)
            for label in (0, 1)
        )
        sample = (
            DataFrame.union(*class_samples)
            .repartition(8, *FINDING_COLUMNS)
            .sortWithinPartitions(*FINDING_COLUMNS)
        )
        training_data = materialize(
            _with_features(sample, words).select("features", "is_secret")
        )
        if training_data.select("is_secret").distinct().count() < 2:
            return cls(words, None)
        classifier = RandomForestClassifier(
            labelCol="is_secret", numTrees=num_trees, maxDepth=max_depth, seed=0
        )
        # Save and reload: a fitted model references its session, which is not always serializable.
        model_path = str(new_run_folder(findings.sparkSession, "forest"))
        classifier.setFeatureSubsetStrategy("onethird").fit(training_data).save(
            model_path
        )
        return cls(words, RandomForestClassificationModel.load(model_path))

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` that each finding is a secret."""
        if self.forest is None:
            return findings.withColumn("probability", F.lit(1.0))
        columns = (sanitize_text(name).alias(name) for name in FINDING_COLUMNS)
        model_input = findings.select(*columns, F.struct("*").alias("finding"))
        predictions = self.forest.transform(_with_features(model_input, self.words))
        scored_finding = F.col("finding").withField(
            "probability", vector_to_array("probability")[1]
        )
        return predictions.select(scored_finding.alias("finding")).select("finding.*")


def scan_for_secrets(
    documents: DataFrame,
    model: SecretFilter,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each candidate's span and ``is_secret`` flag. Values appear only as SHA-256 digests.

    Each text is scanned in full. Texts without candidates, including null and empty ones, produce
    no rows, and duplicate documents produce duplicate rows. A null path is treated as empty, and
    ``threshold`` is inclusive. Rows with a null id are skipped and other columns are ignored.
    """
    return model.judge(find_candidates(documents, path_column)).select(
        "doc_id",
        "start",
        F.length("value").cast("bigint").alias("length"),
        "probability",
        (F.col("probability") >= threshold).alias("is_secret"),
        F.sha2("value", 256).alias("value_sha256"),
    )


def _count_words(batches: Batches) -> Iterator[Output]:
    """Pre-aggregate word counts over several slices, since they share most of their vocabulary."""
    slice_counts = map(_count_batch_words, slice_batches(batches))
    while tables := list(islice(slice_counts, _SLICES_PER_AGGREGATION)):
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        for totals in grouped.aggregate([("n", "sum")]).to_batches():
            yield {"word": totals["word"], "n": totals["n_sum"]}


def _count_batch_words(batch: pa.RecordBatch) -> pa.Table:
    words, _ = split_words(pc.ascii_lower(batch["text"]))
    counts = pa.table(
        {"word": words.dictionary, "n": np.bincount(words.indices.to_numpy())}
    )
    return counts.filter(pc.match_substring_regex(counts["word"], "^[a-z]{4,15}$"))


def _extract_candidates(batches: Batches) -> Iterator[Output]:
    def iter_findings() -> Iterator[tuple]:
        for doc_id, text, path in iter_rows(slice_batches(batches)):
            for start, end in find_candidate_spans(text):
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                yield doc_id, start, text[start:end], before, text[
                    end : end + CONTEXT_CHARS
                ], path

    findings = iter_findings()
    while output := list(islice(findings, _CANDIDATES_PER_OUTPUT)):
        yield output


def _with_features(findings: DataFrame, words: tuple[str, ...]) -> DataFrame:
    def compute_features(batches: Batches) -> Iterator[Output]:
        dictionary = _get_dictionary(words)
        for batch in batches:
            features = [
                extract_features(*row, dictionary)
                for row in iter_batch_rows(batch.select(FINDING_COLUMNS))
            ]
            yield {**dict(zip(batch.column_names, batch.columns)), "features": features}

    featurized = map_batches(
        findings, compute_features, f"{findings.schema.toDDL()}, features array<double>"
    )
    return featurized.withColumn("features", array_to_vector("features"))


@lru_cache(maxsize=1)
def _get_dictionary(words: tuple[str, ...]) -> Dictionary:
    return Dictionary(words)
