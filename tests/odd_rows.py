"""Synthetic edge-case rows for the recorded tables. Many are intentionally malformed."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadbay.schemas import EMPLOYEE_COLUMNS
from loadbay.sources.datasets import TABLE_SCHEMAS
from tests.builders import at

_BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
_DAY = 86_400
_HEADER = ",".join(EMPLOYEE_COLUMNS)

_MESSAGES = [
    (0, _BEFORE_1970, b"", b";;;"),
    (1, at(7 * _DAY), b"\xff", b'"a;b";c;d'),
    (63, at(14 * _DAY), b"\xff", None),
    (64, at(0), None, b""),
    (16_383, at(14 * _DAY + 300), b"k", "a\r\n;\x00;\u2028; Odd@Example.com ".encode()),
    (16_384, at(14 * _DAY + 600), b"k", b"a;b;c;odd@example.com"),
    (16_385, at(14 * _DAY + 900.000001), b"k", b"\xc0\xaf;overlong;c;d"),
    (2**40, at(21 * _DAY), b"k", b"\xed\xa0\x80;surrogate;c;d"),
    (2**62, at(0), b"k", b"a;b;c;d@e;;"),
    (2**63 - 1, at(14 * _DAY + 600), b"k", "\U0001f600;b;c;odd@example.com".encode()),
]

_CSV_LINES = [
    _HEADER.title(),
    '+5," Ann, \\"A\\" ",,  ,29-FEB-00,#,007,-,0009,TRUE,2024-03-10 02:30:00',
    "9223372036854775807,a,b,c,d,e,-0.5,9223372036854775808,1,yes,2023-02-29 00:00:00",
    _HEADER.title(),
    _HEADER.upper(),
    ",,,,,,,,,,",
    "   ",
    '#6,"",b',
    "-7,a,b,c,d,e,1,2,3,false,1969-12-31 23:59:59,surplus,",
]

EDGE_CASE_ROWS = {
    "topic_messages": [
        *(("transactions", 900, *message) for message in 2 * _MESSAGES),
        ("Transactions", 900, 5, at(0), b"k", b"other;topic;c;d"),
        ("transactions", 2**40, 7, at(20 * _DAY), b"k", b"far;partition;c;d"),
    ],
    "consumer_progress": [
        ("transactions", 900, -1, at(0)),
        ("unused", 0, 9, at(0)),
        ("unused", 0, 3, at(0)),
        ("unused", 0, 2**63 - 1, at(1)),
        ("unused", 0, 0, at(2)),
    ],
    "staged_lines": [
        (-1, 1, ""),
        (-1, 2, ";;;"),
        (-1, 5, " a ;\x00;\u2028\x85;d;;"),
        (-1, 2**40, "   "),
        (2**40, 1, ""),
        *((-2, line_number, "\ufeffmarked;;;") for line_number in (1, 2, 2**20)),
    ],
    "outbound_contacts": [
        (-5, _BEFORE_1970, None, None, None, None),
        (-4, at(14 * _DAY + 300), "a", "b", "c", "odd@example.com"),
        (-3, at(14 * _DAY + 600), "a", "b", "c", "odd@example.com"),
        (2**62, at(14 * _DAY), " ", "\n\n", "\t", '"'),
        (2**63 - 1, at(0), "a\nb", "c\r\n", ";\n", ""),
    ],
    "contact_records": [
        (2**40, _BEFORE_1970, None, None, None, None),
        (2**40 + 1, at(0), None, None, None, None),
        (2**40 + 2, at(0), "", "", "", ""),
        (2**40 + 3, at(0), "\xa0\t", "12345", "1 (000) 000-0000", " @ "),
        (2**40 + 4, at(1), " ", "a 123456\n", "١٢٣555-010-0200X9", "@"),
        (2**40 + 5, at(1), "b", "a\xa001234 ", "5550100200", " NoReply@example.com"),
    ],
    "csv_downloads": [
        (-1, "odd uri", at(0), 200),
        (-2, "odd uri", at(0), 200),
        (-3, "Odd URI", at(0), 200),
        (-4, "no first line", at(0), 200),
        (-5, "no lines", at(0), 200),
        (-6, "", at(0), None),
    ],
    "csv_lines": [
        *(
            (-1, line_number, line)
            for line_number, line in enumerate(_CSV_LINES, start=1)
        ),
        (-2, 1, _HEADER),
        *(
            (-3, line_number**12, line)
            for line_number, line in enumerate(_CSV_LINES, start=1)
        ),
        (-4, 2, _HEADER),
        (-7, 1, _HEADER),
        (-7, 2, "1,never,logged"),
    ],
    "emp_records": [
        (
            2**40 + index,
            at(index // 2),
            employee_id,
            " ",
            "",
            " X@x ",
            hire_date,
            None,
            salary,
            manager_id,
        )
        + ("", "TRUE", updated_at)
        for index, (
            employee_id,
            hire_date,
            salary,
            manager_id,
            updated_at,
        ) in enumerate(
            [
                (-17, "29-feb-00", float("nan"), -17, _BEFORE_1970),
                (-17, "29-feb-00", float("nan"), -17, at(0)),
                (-17, "29-feb-00", float("nan"), -17, at(0)),
                (-18, "29-FEB-23", float("inf"), -17, None),
                (-19, "01-JAN-25\n", 0.0, 2**63 - 1, at(0)),
                (-19, "01-JAN-25", -0.0, 2**63 - 1, at(1)),
                (2**63 - 1, "1-JAN-24", float("-inf"), -(2**63), None),
            ]
        )
    ],
}


def copy_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    for table_name in (*TABLE_SCHEMAS, "lineitem"):
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        if table_name in EDGE_CASE_ROWS:
            column_names = [
                column.split()[0] for column in TABLE_SCHEMAS[table_name].split(",")
            ]
            rows = [
                dict(zip(column_names, row, strict=True))
                for row in EDGE_CASE_ROWS[table_name]
            ]
            table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, target_dir / f"{table_name}.parquet")
