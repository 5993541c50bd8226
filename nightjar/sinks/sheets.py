"""Spreadsheet-sized CSV exports and their exact read-back.

Spark has no xlsx writer, so a "sheet" is a CSV file with a header line and
at most ``max_rows`` data rows (a spreadsheet holds 1,048,576 lines, header
included).  Rows are range-partitioned and sorted by the export order, so
files follow one another in that order; ``maxRecordsPerFile`` splits any
partition that is larger than a sheet.

Fidelity: null is written as ``\\N`` and the empty string as ``""`` so the two
stay apart; a text that looks like that null mark gets one more backslash, which
reading takes away; every field that needs it is quoted and quotes are doubled;
multi-line values are read back with ``multiLine``; timestamps carry all six
fraction digits.  Reading always uses an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHEET_MAX_ROWS = 1_048_575

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", emptyValue="")


def _strings(df: DataFrame, pattern: str, change) -> DataFrame:
    """``df`` with every text that matches ``pattern`` changed."""
    return df.select(*(F.when(F.col(f"`{f.name}`").rlike(pattern), change(F.col(f"`{f.name}`"))).otherwise(F.col(f"`{f.name}`")).alias(f.name)
                       if f.dataType.typeName() == "string" else F.col(f"`{f.name}`") for f in df.schema))


def write_sheets(df: DataFrame, path: str, order: list[Column],
                 max_rows: int = SHEET_MAX_ROWS) -> None:
    """Write ``df`` as CSV sheets ordered by ``order`` (file names sort in
    row order), each with a header and at most ``max_rows`` data rows."""
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    df = _strings(df, r"^\\+N$", lambda c: F.concat(F.lit("\\"), c))
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
       .write.options(**CSV_OPTIONS).option("maxRecordsPerFile", max_rows)
       .mode("errorifexists").csv(path))


def read_sheets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read sheets written by ``write_sheets`` with an explicit schema."""
    rows = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return _strings(rows, r"^\\{2,}N$", lambda c: F.substring(c, 2, 1 << 30))
