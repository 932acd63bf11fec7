"""Helpers for preparing document DataFrames for operators and filtering them by the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import materialize_with_join_hint


def sanitize_text(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized, non-null ``text``, dropping rows with a null ``doc_id``."""
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def select_texts_with_hash(documents: DataFrame) -> DataFrame:
    """Return ``select_texts`` plus a ``text_hash`` to distinguish texts that share a ``doc_id``."""
    return select_texts(documents).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents to ``exclusions`` on ``(doc_id, text_hash)``, keeping all columns."""
    excluded_keys = materialize_with_join_hint(
        exclusions.select("doc_id", "text_hash").distinct()
    )
    return _join_on_document_key(documents, excluded_keys, "anti")


def select_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``keep_flags``, deduplicated by ID and text."""
    key_counts = keep_flags.groupBy("doc_id", "text_hash", "kept").count()
    affected_keys = materialize_with_join_hint(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = _join_on_document_key(documents, affected_keys, "anti")
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = _join_on_document_key(documents, duplicate_keys, "semi").groupBy(
        "doc_id", sanitize_text("text")
    )
    return unique_docs.union(
        duplicates.agg(F.first(F.struct("*")).alias("row")).select("row.*")
    )


def _join_on_document_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    same_id = documents["doc_id"] == keys["doc_id"]
    same_text = F.xxhash64(sanitize_text(documents["text"])) == keys["text_hash"]
    return documents.filter(F.col("doc_id").isNotNull()).join(
        keys, same_id & same_text, how
    )
