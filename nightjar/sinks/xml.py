"""XML exports: one element per row under a root element, one file per task."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str = "rows") -> None:
    """Write ``df`` as XML files under the new folder ``path``.

    Columns named ``_x`` become attribute ``x`` of the row element, the way
    ``read_xml`` reads them back; null values are left out.
    """
    (df.write.format("xml").option("rowTag", row_tag).option("rootTag", root_tag)
     .mode("errorifexists").save(path))
