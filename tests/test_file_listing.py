"""Test listing a DataFrame's input files with their metadata as of read time."""

import pytest

from tallywright.session import cut_lineage, settings
from tallywright.sources import files


@pytest.mark.parametrize("older_interface", ["parquet", ""])
def test_lists_input_files_with_sizes_and_ignores_non_file_inputs(
    spark, tmp_path, older_interface
):
    table_dir = tmp_path / "ids 100%"
    spark.range(0, 4, numPartitions=2).write.parquet(str(table_dir))
    with settings(spark, {"spark.sql.sources.useV1SourceList": older_interface}):
        input_files = files.get_input_files(
            spark.read.parquet(str(table_dir))
            .union(spark.range(1))
            .union(cut_lineage(spark.range(1)))
        )
    expected_sizes = {
        files.qualify_path(spark, str(file)): file.stat().st_size
        for file in table_dir.glob("part-*")
    }
    assert {path: size for path, (size, _) in input_files.items()} == expected_sizes
