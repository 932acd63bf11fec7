"""Nearest-centroid language identification, with several TF-IDF centroids per language.

A text is rejected if the distance to its nearest centroid exceeds a threshold. Short texts have
larger distances than long ones, so the threshold follows a baseline for each language and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.arrays import slice_batches
from loadbay.llm.documents import (
    select_texts_with_hash,
    sanitize_text,
    exclude_documents,
)
from loadbay.llm.ngram_vectors import NUM_FEATURES, fit_spherical_kmeans, count_ngrams
from loadbay.tasks import Batches, Output, iter_rows, map_batches, iter_batch_rows

UNDETERMINED = "und"
# Caps the size of the broadcast model, at 256 KiB per centroid.
MAX_CENTROIDS = 1024

# Texts are bucketed into length bands by the bit length of their n-gram count.
_LENGTH_BANDS = 40


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has one column per label. ``usual`` holds baseline cosines by length band."""

    labels: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    usual: dict[str, np.ndarray]

    def nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest centroid's language and cosine, and the text's length band."""
        counts = count_ngrams(text)
        band = int(counts.values.sum()).bit_length()
        if not band or not self.labels:
            return UNDETERMINED, 0.0, band
        cosines = counts.weighted(self.idf).cosines(self.centroids)
        return self.labels[cosines.argmax()], min(float(cosines.max()), 1.0), band


def train_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of labelled rows that contain at least one letter.

    Document frequencies and baseline cosines are computed over all such rows. Only clustering uses
    a sample: up to ``sample_per_language`` distinct texts with the lowest hashes.
    """
    spark = labelled.sparkSession
    train_df = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    train_df = train_df.filter(F.col("lang").isNotNull())
    label_counts = dict(
        train_df.groupBy("lang").count().limit(MAX_CENTROIDS + 1).collect()
    )
    if len(label_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"these labels would need more than {MAX_CENTROIDS} centroids")

    idf = _compute_idf(train_df)
    fit = partial(
        _fit_centroids,
        idf=idf,
        size=sample_per_language,
        clusters=centroids_per_language,
    )
    candidates = _sample_candidates(train_df, sample_per_language)
    by_language = candidates.repartition("lang").sortWithinPartitions(
        "lang", F.xxhash64("text")
    )
    centroid_rows = sorted(
        map_batches(by_language, fit, "lang string, centroid binary").collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    centroid_matrix = np.ascontiguousarray(centroids.reshape(-1, NUM_FEATURES).T)
    model = LanguageModel(
        tuple(row.lang for row in centroid_rows), idf, centroid_matrix, {}
    )
    return replace(
        model,
        usual=_compute_baseline_cosines(train_df, spark.sparkContext.broadcast(model)),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_baseline_ratio: float = 0.4
) -> DataFrame:
    """Predict ``lang_pred`` from each document's text alone, with cosine similarity as ``score``.

    A document is ``rejected`` if its ``distance`` (1 - score) exceeds ``max_distance``, the point
    where the cosine drops to ``min_baseline_ratio`` times the baseline. Null texts and texts with
    no letters are labelled ``und``, score 0 and are rejected. An empty model also labels all other
    texts ``und``, but does not reject them. Ties are broken alphabetically by language. Texts are
    not truncated, and duplicate rows are classified separately. Rows with a null id and extra
    columns are ignored. Empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Batches) -> Iterator[Output]:
        for batch in slice_batches(batches):
            predictions = []
            for doc_id, text_hash, text in iter_batch_rows(batch):
                lang, cosine, band = broadcast_model.value.nearest(text)
                baseline = broadcast_model.value.usual.get(lang)
                min_cosine = (
                    0.0
                    if baseline is None
                    else min_baseline_ratio * float(baseline[band])
                )
                rejection_fields = (
                    1 - cosine,
                    1 - min_cosine,
                    not band or cosine < min_cosine,
                )
                predictions.append((doc_id, lang, cosine, *rejection_fields, text_hash))
            yield predictions

    schema = (
        "doc_id bigint, lang_pred string, score double, distance double, max_distance double, "
        "rejected boolean, text_hash bigint"
    )
    return map_batches(select_texts_with_hash(documents), predict_batches, schema)


def drop_unknown_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the documents that ``identify_languages`` rejects."""
    return exclude_documents(
        documents, identify_languages(documents, model).filter("rejected")
    )


def _compute_idf(train_df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Iterator[Output]:
        # The extra element after the last feature holds the document count.
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for (text,) in iter_rows(slice_batches(batches)):
            features = count_ngrams(text).features
            doc_freqs[features] += 1
            doc_freqs[NUM_FEATURES] += len(features) > 0
        yield {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}

    partial_counts = map_batches(
        train_df.select("text"), count_doc_freqs, "feature bigint, texts bigint"
    )
    features, totals = partial_counts.groupBy("feature").sum("texts").toArrow().columns
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[features.to_numpy()] = totals.to_numpy()
    return (
        np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES])) + 1
    ).astype(np.float32)


def _sample_candidates(train_df: DataFrame, size: int) -> DataFrame:
    """Sample about ``2 * size`` distinct texts per language before shuffling any text."""
    with_letters = train_df.filter(F.col("text").rlike(r"\p{L}"))
    text_counts = with_letters.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    hash_fraction = F.xxhash64("text") / 2.0**64 + 0.5
    is_sampled = hash_fraction * F.col("texts") <= 2 * size + 20
    sampled = with_letters.join(F.broadcast(text_counts), "lang").filter(is_sampled)
    return sampled.select("lang", "text").distinct()


def _fit_centroids(
    batches: Batches, idf: np.ndarray, size: int, clusters: int
) -> Iterator[Output]:
    for lang, rows in groupby(iter_rows(slice_batches(batches)), itemgetter(0)):
        ngram_counts = (count_ngrams(text) for _, text in islice(rows, size))
        if vectors := [
            counts.weighted(idf) for counts in ngram_counts if len(counts.features)
        ]:
            yield [
                (lang, centroid.tobytes())
                for centroid in fit_spherical_kmeans(vectors, clusters).T
            ]


def _compute_baseline_cosines(
    train_df: DataFrame, model: Broadcast
) -> dict[str, np.ndarray]:
    """Compute the mean cosine of correctly classified texts by language and length band.

    The baseline decays towards 0 below the shortest observed band.
    """

    def score_batches(batches: Batches) -> Iterator[Output]:
        for batch in slice_batches(batches):
            predictions = (
                (lang, model.value.nearest(text))
                for lang, text in iter_batch_rows(batch)
            )
            yield [
                nearest
                for lang, nearest in predictions
                if nearest[0] == lang and nearest[2]
            ]

    scores = map_batches(
        train_df, score_batches, "lang string, cosine double, band int"
    )
    means = sorted(scores.groupBy("lang", "band").avg("cosine").collect())
    baselines = {}
    for lang, lang_means in groupby(means, itemgetter(0)):
        _, bands, cosines = zip(*lang_means)
        # The cosine of a short text grows with the square root of its length.
        band_offsets = np.minimum(np.arange(_LENGTH_BANDS) - bands[0], 0)
        baselines[lang] = np.interp(np.arange(_LENGTH_BANDS), bands, cosines) * 2 ** (
            band_offsets / 2
        )
    return baselines
