"""Publish records as a table in the session catalog."""

from uuid import uuid4

from pyspark.sql import DataFrame


def save_as_table(
    records: DataFrame,
    name: str,
    table_format: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Create or overwrite the catalog table ``name`` and return it as read from the catalog.

    ``table_format`` is any format the session supports, such as ``delta`` if installed.
    Without ``location`` this is a managed table. With it, each run writes to a new subfolder
    and points the table there, so existing data in ``location`` is never deleted.
    """
    writer = records.write.format(table_format).mode("overwrite")
    if location:
        writer = writer.option("path", f"{location}/{uuid4().hex}")
    writer.saveAsTable(name)
    return records.sparkSession.table(name)
