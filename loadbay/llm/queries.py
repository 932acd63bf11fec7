"""Queries that run the corpus operators on a directory of tables and return auditable results."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm import chat_template
from loadbay.llm.arrays import slice_batches
from loadbay.llm.decontamination import build_leak_report
from loadbay.llm.exact_dedup import find_exact_duplicates
from loadbay.llm.language_id import identify_languages, train_language_model
from loadbay.llm.lm_scoring import score_documents
from loadbay.llm.packing import pack_documents, with_checksums
from loadbay.llm.reply_trees import PART_CHARS, format_branches, build_reply_chains
from loadbay.llm.simhash import find_near_duplicates
from loadbay.llm.token_store import TokenStore
from loadbay.llm.tokenizing import Encoding
from loadbay.llm.warc import extract_page_id, read_archives, write_archives
from loadbay.sources.datasets import read_table
from loadbay.storage import new_run_folder
from loadbay.tasks import Batches, Output, iter_rows, map_batches

_DIGESTS_PER_OUTPUT = 10_000


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    encoding = Encoding.from_file("byte_bpe_50k.json", end_id=0)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), encoding, capacity=1024
    )
    return with_checksums(pieces, encoding).drop("token_ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as wavelet matrices, then read back and summarise each document."""
    documents = read_table(spark, data_dir, "documents")
    encoding = Encoding.from_file("word_bpe_49k.json", end_id=2)
    stored = TokenStore.write(
        documents, new_run_folder(spark, "tokens"), encoding
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out a seventh of the documents from training."""
    is_holdout = _in_fold(2, of=7)
    scores = score_documents(
        read_table(spark, data_dir, "documents"), is_training=~is_holdout
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id", is_holdout, *count_columns, "base_score", "score", "perplexity"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back, validate and summarise each record."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), new_run_folder(spark, "archives")
    )
    is_valid = F.assert_true(
        F.col("damage").isNull(), F.concat_ws(": ", "file", "damage")
    ).isNull()
    return (
        read_archives(files)
        .filter(is_valid)
        .select(
            extract_page_id("record_id").alias("page_id"),
            "payload_bytes",
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            extract_page_id("refers_to").alias("refers_to"),
        )
    )


def build_chat_report(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Format each conversation, then hash the turns and loss-span text parsed from the output."""
    formatted = format_branches(build_reply_chains(turns), part_chars=part_chars)
    parts = formatted.select("tree_id", "part", "formatted", "loss_spans")
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )
    return map_batches(parts, _digest_chats, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(1, of=3)
    languages = identify_languages(
        documents, train_language_model(documents.filter(~is_holdout))
    )
    return languages.select("doc_id", is_holdout, "lang_pred", "score", "rejected")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its group at Hamming distance <= 4."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    return build_leak_report(documents, read_table(spark, data_dir, "benchmark"))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")


def _digest_chats(batches: Batches) -> Iterator[Output]:
    chats = groupby(iter_rows(slice_batches(batches, "formatted")), itemgetter(0))
    digests = ((conv_id, *_digest_chat(parts)) for conv_id, parts in chats)
    while output := list(islice(digests, _DIGESTS_PER_OUTPUT)):
        yield output


def _digest_chat(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, part, formatted, spans in parts:
        turns = chat_template.parse(formatted, continues=part > 0)
        loss_text = chat_template.extract_loss_text(
            formatted, (span.values() for span in spans)
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
