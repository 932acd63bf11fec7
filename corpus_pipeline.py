"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
regardless of their names. Every stage processes texts without truncation, drops rows with a null
``doc_id``, and returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from loadbay.llm.decontamination import drop_contaminated
from loadbay.llm.exact_dedup import drop_exact_duplicates
from loadbay.llm.language_id import drop_unknown_languages, train_language_model
from loadbay.llm.packing import pack_documents, with_checksums
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.llm.tokenizing import Encoding
from loadbay.session import build_session
from loadbay.sources.datasets import read_table
from loadbay.storage import materialize, new_run_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop texts that match no language.

    Null and empty texts are also dropped. A null ``lang`` only excludes a row from training.
    """
    return drop_unknown_languages(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id.

    Null and empty texts compare equal. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates.

    Null and blank texts share a fingerprint. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return segments with token ids and checksums.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    encoding = Encoding.from_file("byte_bpe_50k.json", end_id=0)
    segments = with_checksums(pack_documents(docs, encoding, capacity=1024), encoding)
    return segments.select(*segments.drop("token_ids").columns, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    run_dir = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), run_dir / name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
