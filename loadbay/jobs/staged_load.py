"""Move delimited records between a table and a staging area of text files."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import ColumnOrName, utf8_length
from loadbay.operators.records import (
    CONTACT_FORMAT,
    RecordFormat,
    filter_valid,
    encode_records,
    parse_lines,
    rejected,
)
from loadbay.session import create_empty_df
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey, Target
from loadbay.sources.staging import StagingArea


@dataclass(frozen=True)
class LineLoader:
    """Loads the leading fields of each staged line and quarantines lines with too few fields.

    With ``keep_origin``, each row also includes its source file and any truncated text.
    """

    target: Target
    quarantine: FolderTable
    record_format: RecordFormat = CONTACT_FORMAT
    load_time: datetime | None = None
    keep_origin: bool = False

    def provision(self) -> None:
        """Create the target and quarantine tables if missing, so they exist before data arrives."""
        lines = create_empty_df(
            self.quarantine.spark, "line_text string, source_file string"
        )
        records, rejects = self._split(lines)
        self.target.provision(records.schema)
        self.quarantine.provision(rejects.schema)

    def __call__(self, lines: DataFrame, load_key: IdempotencyKey) -> int:
        records, rejects = self._split(lines)
        self.quarantine.append(rejects, load_key)
        return self.target.load(records, load_key, self.load_time)

    def _split(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        parsed = parse_lines(lines, self.record_format, strict=False)
        rejects = rejected(parsed).select(
            "source_file", "line_text", "reason", "field_count"
        )
        origin_columns = ("source_file", "dropped_text") if self.keep_origin else ()
        return (
            filter_valid(parsed).select(*self.record_format.fields, *origin_columns),
            rejects,
        )


def load_staged(staging: StagingArea, loader: LineLoader) -> int:
    """Load pending files exactly once and clear the staging area. An empty area is not an error."""
    loader.provision()
    return staging.drain(loader)


def build_file_report(
    loader: LineLoader, file_column: ColumnOrName = "source_file"
) -> DataFrame:
    """Return load statistics per file. Requires a loader with ``keep_origin`` enabled."""
    row_bytes = utf8_length(loader.record_format.fields).alias("bytes")
    loaded = loader.target.read().select("source_file", "dropped_text", row_bytes)
    quarantined = loader.quarantine.read().select("source_file", "reason")
    return (
        loaded.unionByName(quarantined, allowMissingColumns=True)
        .groupBy(file_column)
        .agg(
            F.count("bytes").alias("loaded_rows"),
            F.count("dropped_text").alias("truncated_rows"),
            F.count("reason").alias("quarantined_rows"),
            F.zeroifnull(F.sum("bytes")).alias("loaded_bytes"),
        )
    )


def export_lines(
    rows: DataFrame,
    staging: StagingArea,
    rejects: FolderTable,
    record_format: RecordFormat = CONTACT_FORMAT,
) -> None:
    """Stage rows as delimited lines. Rows that cannot be encoded are written to ``rejects``."""
    encoded = encode_records(rows, record_format)
    rejects.append(rejected(encoded).drop("line_text"))
    staging.add(filter_valid(encoded))
