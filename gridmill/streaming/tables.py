"""Streaming repair of decoded tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridmill.operators.fragments import (
    get_distinct_fragments,
    get_rejected_rows,
    to_records,
)
from gridmill.operators.repair import repair_tables
from gridmill.options import RepairOptions
from gridmill.schemas import GRID_TYPE, RECORDS_SCHEMA
from gridmill.streaming.job import StreamJob

_REJECTED_ROWS_SCHEMA = f"doc_id string, page int, table_no int, problem string, error string, cell_rows {GRID_TYPE}"


class RepairStream(StreamJob):
    """Deduplicates and repairs incoming fragments, then appends their records to a table."""

    def start(
        self, raw_tables: DataFrame, options: RepairOptions = RepairOptions()
    ) -> list[StreamingQuery]:
        """Start the queries on a ``raw_tables`` stream. Spark's file sink makes both outputs exactly-once."""
        outputs = {
            "records": to_records(
                repair_tables(get_distinct_fragments(raw_tables), options)
            ),
            "quarantine": get_rejected_rows(raw_tables),
        }
        return [
            self._start(
                df.writeStream.format("parquet").option(
                    "path", f"{self.location}/{name}"
                ),
                name,
            )
            for name, df in outputs.items()
        ]

    def records(self) -> DataFrame:
        """Return the records appended so far."""
        return self.spark.read.schema(RECORDS_SCHEMA).parquet(
            f"{self.location}/records"
        )

    def quarantine(self) -> DataFrame:
        """Return the rows rejected so far because of a decode error or a missing key."""
        return self.spark.read.schema(_REJECTED_ROWS_SCHEMA).parquet(
            f"{self.location}/quarantine"
        )
