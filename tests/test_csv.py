import pytest
from loadbay.sources.csv_files import read_csv_files
from tests.builders import at, write_lines
from tests.compare import collect_sorted_rows


def test_detects_header_in_file_split_across_partitions(
    spark, tmp_path, folder, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    write_lines(tmp_path / "in/long.csv", "n", *map(str, range(1000)))
    files = read_csv_files(folder / "in")
    assert files.lines.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(files.headers, "header") == [("n",)]
    assert files.texts(["n"]).count() == 1000
