"""Small synthetic document tables and pure-Python reference helpers."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LONG_TEXT = " ".join(
    f"Word{index % 977}, item {index % 31}." for index in range(25_000)
)

# Covers null, empty, blank and very long texts, ties, a duplicate row and a null ID.
EDGE_CASE_DOCUMENTS = [
    (-(2**62), None),
    (-3, ""),
    (-2, " \t\n\x0b\x0c\r "),
    (-1, LONG_TEXT),
    (
        2**40,
        "Ünï ÜNÏ İstanbul. ß 漢字 🙂\u00a0x \x00 <|endoftext|> it's  12,5\n\n end ",
    ),
    (2**40 + 1, "Same WORDS in a row"),
    (2**40 + 2, "same words IN A ROW"),
    (2**62, "a row that comes twice"),
    (2**62, "a row that comes twice"),
    (None, "a row without an id"),
]

# Column names that the operators themselves use.
CONFLICTING_COLUMN_NAMES = (
    "start length offset rank count key digest score kept row first group fingerprint text_hash "
    "component_id sequence_id token_ids rejected is_training features probability value content "
    "_block _lookup_0 depth ancestor total payload refers_to a.b"
).split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str, tasks: int = 3
) -> DataFrame:
    """Build a DataFrame of up to ``tasks`` partitions, adding columns to test name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(tasks).withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple], tasks: int = 3) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    return table(
        spark, rows, "doc_id bigint, text string, lang string, source string", tasks
    )


def documents_with_ids(rows: list[tuple]) -> list[tuple[int, str]]:
    return sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )


def ascii_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )


def generate_text(
    rng: random.Random, word_count: int, syllables: str = "ka lo mi tu ren sa vo pel"
) -> str:
    """Generate ``word_count`` random words of one to three syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(word_count)
    )
