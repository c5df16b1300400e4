"""Keep the published records in sync with corrected and withdrawn documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gridmill.operators.blocks import join_by_document, page_block
from gridmill.operators.fragments import as_fragments, to_records
from gridmill.operators.repair import repair_tables
from gridmill.options import RepairOptions
from gridmill.schemas import FRAGMENT_KEY, INPUT_SCHEMAS, RECORDS_SCHEMA
from gridmill.sinks.parquet_folders import VersionedPartitions
from gridmill.sources.reissues import (
    check_reissues,
    latest_reissues,
    reissued_tables,
    rejected_reissues,
)
from gridmill.workspace import materialize, materialize_and_count, scratch_scope

_RECORDS_SCHEMA = f"{RECORDS_SCHEMA}, reissue_id bigint"
_VERSIONS_SCHEMA = "doc_id string, reissue_id bigint, issued_at timestamp, withdrawn boolean, n_fragments int, n_records bigint"


class PublishedRecords:
    """Stores the repaired records of a corpus under ``location`` and merges reissues into them.

    Attributes:
        records: the current records, with their source ``reissue_id``, if any.
        versions: the current reissue of each document. A withdrawal is kept as a tombstone, so a
            late-arriving older reissue cannot restore the document.
        quarantine: the rejected reissues.

    Documents are hash-partitioned, and a merge rewrites only the affected partitions. For a large table, set
    ``partitions`` well above the number of documents per merge; it is fixed when the tables are first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        options: RepairOptions = RepairOptions(),
        partitions: int = 8,
    ):
        self._spark = spark
        self._options = options
        quarantine_schema = f"{INPUT_SCHEMAS['report_reissues']}, status string"
        self.records = VersionedPartitions(
            spark,
            f"{location}/records",
            _RECORDS_SCHEMA,
            ["doc_id"],
            partitions,
            page_block(),
        )
        self.versions = VersionedPartitions(
            spark, f"{location}/versions", _VERSIONS_SCHEMA, ["doc_id"], partitions
        )
        self.quarantine = VersionedPartitions(
            spark,
            f"{location}/quarantine",
            quarantine_schema,
            ["reissue_id"],
            partitions,
        )

    def publish(self, fragments: DataFrame) -> None:
        """Run the initial load: write the records of the originally extracted documents to a new table."""
        if not self.records.is_new():
            raise ValueError(
                "records were already published here; merge reissues to change them"
            )
        records = to_records(repair_tables(fragments, self._options))
        self.records.replace(records.withColumn("reissue_id", expr("bigint(NULL)")))

    def merge(self, reissues: DataFrame) -> None:
        """Apply each document's latest valid reissue, unless a newer one has already been applied.

        Each document's records are replaced atomically. ``versions`` is written last, so rerunning an
        interrupted merge completes it. Merges are idempotent and order-independent.
        """
        with scratch_scope(self._spark):
            checked, n_rejected = materialize_and_count(
                check_reissues(reissues), expr("status != 'ok'")
            )
            if n_rejected:
                self.quarantine.replace(rejected_reissues(checked))
            updates, n_updates = materialize_and_count(
                self._not_yet_in_force(latest_reissues(checked)), lit(True)
            )
            if n_updates:
                tables = materialize(
                    repair_tables(as_fragments(reissued_tables(updates)), self._options)
                )
                self.records.replace(to_records(tables, "reissue_id"), keys=updates)
                self.versions.replace(_with_sizes(updates, tables))

    def _not_yet_in_force(self, latest: DataFrame) -> DataFrame:
        applied = self.versions.read(around=latest).selectExpr(
            "doc_id", "struct(issued_at, reissue_id) AS in_force"
        )
        is_newer = "in_force IS NULL OR struct(issued_at, reissue_id) > in_force"
        return latest.join(applied, "doc_id", "left").filter(is_newer).drop("in_force")


def current_fragments(fragments: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the fragments of each document's latest version, with their source ``reissue_id``, if any."""
    latest = materialize(latest_reissues(check_reissues(reissues)))
    unchanged = join_by_document(fragments, latest.select("doc_id"), "anti")
    return unchanged.unionByName(
        as_fragments(reissued_tables(latest)), allowMissingColumns=True
    )


def reissue_diff(
    fragments: DataFrame, reissues: DataFrame, options: RepairOptions = RepairOptions()
) -> DataFrame:
    """Return the records ``added``, ``removed`` or ``changed`` by each document's latest reissue.

    Records are matched by position. Only reissued documents are repaired, and the two versions of a
    fragment are compared as whole grids to avoid shuffling individual records.
    """
    latest = materialize(latest_reissues(check_reissues(reissues)))
    grid_columns = [*FRAGMENT_KEY, "cell_rows"]
    old = join_by_document(fragments, latest.select("doc_id"), "semi").selectExpr(
        *grid_columns, "false AS is_new"
    )
    new = as_fragments(reissued_tables(latest)).selectExpr(
        *grid_columns, "true AS is_new"
    )
    versions = (
        repair_tables(old.unionByName(new), options)
        .groupBy(FRAGMENT_KEY)
        .agg(
            expr(
                "ifnull(any_value(if(is_new, NULL, records), true), array()) AS old_cells"
            ),
            expr(
                "ifnull(any_value(if(is_new, records, NULL), true), array()) AS new_cells"
            ),
        )
    )
    return (
        versions.selectExpr(
            *FRAGMENT_KEY,
            "posexplode(arrays_zip(old_cells, new_cells)) AS (position, pair)",
        )
        .filter("NOT pair.old_cells <=> pair.new_cells")
        .selectExpr(
            *FRAGMENT_KEY,
            "position + 1 AS row_number",
            "CASE WHEN pair.old_cells IS NULL THEN 'added' WHEN pair.new_cells IS NULL THEN 'removed' "
            "ELSE 'changed' END AS change",
            "pair.*",
        )
    )


def _with_sizes(reissues: DataFrame, tables: DataFrame) -> DataFrame:
    counts = tables.groupBy("doc_id").agg(
        expr("int(count(*)) AS n_fragments"), expr("sum(size(records)) AS n_records")
    )
    return reissues.join(counts, "doc_id", "left").fillna(
        0, ["n_fragments", "n_records"]
    )
