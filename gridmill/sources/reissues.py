"""Parse and validate reissues: corrections that replace or withdraw a whole document, sent as JSON decoder dumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    concat,
    expr,
    forall,
    format_string,
    from_json,
    get,
    lit,
    max_by,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from gridmill.functions.arrays import bind, or_empty, record, total, unpack
from gridmill.functions.reuse import built_once
from gridmill.operators.fragments import as_raw_tables
from gridmill.schemas import BBOX_TYPE, GRID_TYPE
from gridmill.workspace import repartition_by_keys

# The declared schema of a payload. ``cell_rows`` is first read as a variant, because the JSON reader
# also accepts numbers and objects for string fields.
PAYLOAD_SCHEMA = f"array<struct<page: int, table_no: int, bbox: {BBOX_TYPE}, page_height: double, cell_rows: variant>>"

_GRID_VARIANTS = ("VOID", "ARRAY<VOID>", "ARRAY<ARRAY<VOID>>", "ARRAY<ARRAY<STRING>>")
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def check_reissues(reissues: DataFrame) -> DataFrame:
    """Deduplicate reissues and add a ``status``: ``ok``, ``bad_kind``, ``bad_payload`` or ``bad_key``.

    Accepted replacements include their parsed ``fragments``; rejected reissues keep their ``payload``.
    """
    deduplicated = reissues.dropDuplicates(["reissue_id"])
    return deduplicated.select("*", unpack(_validation_result())).withColumn(
        "payload", expr("if(status = 'ok', NULL, payload)")
    )


def reissue_summary(validated: DataFrame) -> DataFrame:
    """Return the status of each validated reissue, with fragment and row counts for accepted replacements."""
    return validated.select(
        "reissue_id",
        "doc_id",
        "status",
        array_size("fragments").alias("n_fragments"),
        total("fragments.cell_rows", lambda rows: size(or_empty(rows))).alias("n_rows"),
    )


def rejected_reissues(validated: DataFrame) -> DataFrame:
    """Return the reissues that failed validation, with their payload and status."""
    return validated.filter("status != 'ok'").drop("fragments")


def latest_reissues(validated: DataFrame) -> DataFrame:
    """Return each document's latest accepted reissue by ``issued_at``, breaking ties by highest ``reissue_id``."""
    version = expr(
        "struct(reissue_id, issued_at, change_kind = 'withdraw' AS withdrawn, fragments)"
    )
    latest = max_by(version, struct("issued_at", "reissue_id")).alias("latest")
    return (
        validated.filter("status = 'ok'")
        .groupBy("doc_id")
        .agg(latest)
        .select("doc_id", "latest.*")
    )


def reissued_tables(reissues: DataFrame) -> DataFrame:
    """Explode reissue ``fragments`` into the ``raw_tables`` schema, plus ``reissue_id``.

    One payload contains a whole document, so its fragments are repartitioned by document and page.
    """
    tables = reissues.selectExpr(
        "doc_id", "reissue_id", "issued_at AS extracted_at", "inline(fragments)"
    )
    return repartition_by_keys(as_raw_tables(tables, "reissue_id"), "doc_id", "page")


@built_once
def _validation_result() -> Column:
    kind = col("change_kind")

    def build_key(fragment: Column) -> Column:
        """Return a composite key of page and table number, or null if either is null."""
        return concat(
            fragment["page"].cast("string"),
            lit(" "),
            fragment["table_no"].cast("string"),
        )

    def validate(fragments: Column) -> Column:
        keys = transform(fragments, build_key)
        status = (
            when(kind == "withdraw", "ok")
            .when(~kind.eqNullSafe("replace"), "bad_kind")
            .when(fragments.isNull(), "bad_payload")
            .when(
                size(array_distinct(array_compact(keys))) < size(fragments), "bad_key"
            )
            .otherwise("ok")
        )
        return bind(
            status,
            lambda value: record(
                status=value, fragments=when(value == "ok", fragments)
            ),
        )

    return bind(when(kind == "replace", _parse_payload(col("payload"))), validate)


def _parse_payload(payload: Column) -> Column:
    """Parse a payload into fragments. Return null unless it is one complete JSON array matching ``PAYLOAD_SCHEMA``.

    ``from_json`` accepts a single object as an array and ignores anything after the first value. To reject
    both cases, the payload is wrapped in a list that must end with a sentinel derived from its hash.
    """
    sentinel = F.hash(payload)
    wrapped = concat(
        lit('{"parts": ['), payload, format_string(', [{"page": %d}]]}', sentinel)
    )

    def is_well_typed(fragment: Column) -> Column:
        rows = fragment["cell_rows"]
        return fragment.isNotNull() & (
            rows.isNull() | schema_of_variant(rows).isin(*_GRID_VARIANTS)
        )

    def extract_fragments(parsed: Column) -> Column:
        fragments = get(parsed["parts"], 0)
        tail = get(parsed["parts"], 1)
        is_valid = (
            parsed["malformed"].isNull()
            & (get(tail, 0)["page"] == sentinel)
            & forall(fragments, is_well_typed)
        )
        typed = transform(
            fragments,
            lambda item: item.withField("cell_rows", item["cell_rows"].cast(GRID_TYPE)),
        )
        return when(is_valid, typed)

    return bind(
        from_json(
            wrapped, f"parts array<{PAYLOAD_SCHEMA}>, malformed string", _STRICT_JSON
        ),
        extract_fragments,
    )
