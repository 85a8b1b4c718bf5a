"""CSV ingestion that preserves raw values and malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidyvault.functions.csv_lines import field_value, has_field_count, split_line


def read_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Recursively read the UTF-8 files in ``input_dir`` into ``line`` and ``file_path`` columns.

    Records never span multiple lines, so large files can be split across tasks.
    """
    text_df = reader.option("recursiveFileLookup", "true").text(input_dir)
    return text_df.select(F.col("value").alias("line"), "_metadata.file_path")


def parse_lines(
    lines_df: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return parsed records (``line`` plus string fields) and malformed lines (``bad_line``).

    Empty lines and header lines are skipped anywhere in a file. Both DataFrames include
    ``file_path`` and ``file_id``, which comes from a ``file_id=<n>`` path segment, if present.
    """
    line = F.col("line")
    file_columns = (_file_id(F.col("file_path")).alias("file_id"), "file_path")
    lines_df = lines_df.filter(~line.isin("", ",".join(fields)))
    is_well_formed = has_field_count(line, len(fields))

    field_columns = {
        name: field_value(F.get("parts", index)) for index, name in enumerate(fields)
    }
    split_df = lines_df.filter(is_well_formed).select(
        *file_columns, line, split_line(line).alias("parts")
    )
    bad_lines_df = lines_df.filter(~is_well_formed).select(
        *file_columns, line.alias("bad_line")
    )
    return split_df.withColumns(field_columns).drop("parts"), bad_lines_df


def file_key(path: Column) -> Column:
    """Return the key that identifies an input file: its ID if present, otherwise its path."""
    return F.coalesce(_file_id(path).cast("string"), path)


def _file_id(path: Column) -> Column:
    marker = "/file_id="
    id_string = F.substring_index(F.substring_index(path, marker, -1), "/", 1)
    return F.when(path.contains(marker), id_string.try_cast("long"))
