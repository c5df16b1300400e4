"""Build input tables from dictionaries. Omitted columns default to null."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmill.schemas import BBOX_FIELDS, INPUT_SCHEMAS

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
FULL_PAGE = (50.0, 40.0, 550.0, 760.0)


def make_fragment(
    cell_rows, page=1, table_no=1, doc_id="a.pdf", box=FULL_PAGE, **other
):
    """Build a ``raw_tables`` row. By default, the table reaches the top and bottom page margins."""
    location = {
        "doc_id": doc_id,
        "page": page,
        "table_no": table_no,
        "bbox": box and dict(zip(BBOX_FIELDS, box)),
    }
    return (
        location
        | {"page_height": 800.0, "cell_rows": cell_rows, "extracted_at": NOON}
        | other
    )


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the input table ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_corpus(folder, **tables):
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def write_files(folder, contents):
    """Write files from a mapping of relative path to bytes. ``None`` produces an empty file."""
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content or b"")
    return str(folder)
