"""XML files as tables: one row per element named by a row tag.

Spark's XML source splits files on the row tag, so large exports are read in
parallel; attributes become fields prefixed with ``_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: str | None = None) -> DataFrame:
    """Rows of the ``row_tag`` elements of the XML files under ``path``.

    With a ``schema`` the values are cast to it and nothing is inferred (one
    pass over the files); malformed elements give null fields instead of
    failing the job.
    """
    reader = spark.read.format("xml").option("rowTag", row_tag).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
