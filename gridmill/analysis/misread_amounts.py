"""Locate the single misread cell that causes reconciliation checks to fail.

A *block* is a total row plus the rows it covers, or a single row not covered by any total. Its checks form a graph,
with one node per column sum or row check (coin-in minus coin-out equals win) and one edge per cell. Correcting a cell
fixes a block only if the cell is in every failing check and no passing check, and both of its checks imply the same
value. One summary per column is enough to determine this, so a block of any length needs only a plain aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    sequence,
    size,
    struct,
    transform,
    when,
)

from gridmill.analysis.amounts import assign_total_spans
from gridmill.analysis.gaming import WIN_COLUMNS
from gridmill.functions.arrays import bind, record, unpack
from gridmill.functions.numbers import parse_amount
from gridmill.functions.reuse import built_once
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.operators.combining import find_label_positions
from gridmill.schemas import LOGICAL_TABLE_KEY
from gridmill.workspace import materialize

_SPAN_KEY = [*LOGICAL_TABLE_KEY, "span"]
_ROW_KEY = [*LOGICAL_TABLE_KEY, "logical_row"]
_ROWS_PER_BUCKET = 64

# With these signs applied, the amounts in a valid row sum to 0.
_ROW_CHECK_SIGNS = {"coin_in": 1, "coin_out": -1, "printed": -1}

# Candidate corrections in one column. ``free`` cells are in no row check; the ``suspect`` cell is in a failing one.
# ``gap`` is the total (last row) minus the sum of the other cells, so subtract it from the total or add it to another.
_CANDIDATES_SQL = """
    CASE WHEN n_broken = 1 AND c.gap != 0
         THEN struct(c.n_free AS n, c.col_idx, c.free AS logical_row, if(c.free = last_row, -c.gap, c.gap) AS change)
         WHEN n_broken_rows = 1 AND c.suspect IS NOT NULL AND CASE WHEN c.gap IS NULL THEN n_broken = 1
              ELSE n_broken = 2 AND c.gap = if(c.suspect = last_row, -c.change, c.change) END
         THEN struct(1 AS n, c.col_idx, c.suspect AS logical_row, c.change) END
"""


def locate_misread_amounts(tables: DataFrame) -> DataFrame:
    """Return one row per failing block of the repaired tables, keyed by ``last_row``, with ``n_broken`` failed checks.

    ``n_candidates`` counts the cells, including blank ones, that could be changed on their own to satisfy all checks.
    ``status`` is ``unexplained`` if there are none and ``ambiguous`` if there are several. A ``located`` block reports
    the cell's ``logical_row``, ``col_idx``, text and ``corrected`` value.

    A column is checked if its total is an amount, and a row if at least two of its three amounts are present.
    Non-amount cells are treated as 0.
    """
    rows = _materialize_rows(tables)
    findings = _find_failing_blocks(rows)
    located = rows.select(*_ROW_KEY, "cells").join(
        findings.filter("status = 'located'").hint("shuffle_hash"), _ROW_KEY
    )
    cell = get("cells", "col_idx")
    return located.unionByName(
        findings.filter("status != 'located'"), allowMissingColumns=True
    ).select(
        *LOGICAL_TABLE_KEY,
        "last_row",
        "n_broken",
        "n_candidates",
        "status",
        "logical_row",
        "col_idx",
        cell.alias("cell"),
        _corrected_amount(cell, col("change")).alias("corrected"),
    )


def correct_amounts(tables: DataFrame) -> DataFrame:
    """Return every ``amount`` in the stitched tables, applying the corrections from ``locate_misread_amounts``.

    ``standing`` is ``corrected`` for a located cell (even a blank one), ``doubtful`` for all cells in an ambiguous
    or unexplained block, and ``as_printed`` otherwise. The original text is preserved in ``cell``.
    """
    cells = _join_findings(_materialize_rows(tables)).selectExpr(
        *_ROW_KEY, "labels", "it", "posexplode(cells)"
    )
    is_misread = expr("it.logical_row = logical_row AND it.col_idx = pos")
    status = (
        when(is_misread, "corrected")
        .when(col("it.status") != "located", "doubtful")
        .otherwise("as_printed")
    )
    cell = col("col")
    return cells.select(
        *LOGICAL_TABLE_KEY,
        "logical_row",
        col("pos").alias("col_idx"),
        get("labels", "pos").alias("label"),
        cell.alias("cell"),
        when(is_misread, _corrected_amount(cell, col("it.change")))
        .otherwise(parse_amount(cell))
        .alias("amount"),
        status.alias("standing"),
    ).filter("amount IS NOT NULL")


def _materialize_rows(tables: DataFrame) -> DataFrame:
    return materialize(
        assign_total_spans(tables).select(
            *_SPAN_KEY, "logical_row", "is_total", "labels", "cells"
        )
    )


def _corrected_amount(cell: Column, delta: Column) -> Column:
    return (coalesce(parse_amount(cell), lit(0)) + delta).cast("decimal(38,4)")


def _join_findings(rows: DataFrame) -> DataFrame:
    """Add each block's finding to its rows as ``it``, using a hash join with the rows on the streamed side.

    One total may cover most of a table, so this range join replicates each finding to every row bucket it overlaps.
    """
    row_bucket, first_bucket, last_bucket = (
        expr(f"{name} div {_ROWS_PER_BUCKET}")
        for name in ("logical_row", "first_row", "last_row")
    )
    findings = _find_failing_blocks(rows).select(
        struct("*").alias("it"),
        explode(sequence(first_bucket, last_bucket)).alias("stretch"),
    )
    same_table = [col(name) == col(f"it.{name}") for name in LOGICAL_TABLE_KEY]
    in_block = expr("logical_row BETWEEN it.first_row AND it.last_row")
    return rows.join(
        findings.hint("shuffle_hash"),
        [*same_table, row_bucket == col("stretch"), in_block],
        "left",
    )


def _find_failing_blocks(rows: DataFrame) -> DataFrame:
    """Materialize the failing blocks. A ``located`` block includes the cell's position and the ``change`` to apply."""
    blocks = materialize(_summarize_blocks(rows))
    totals = blocks.filter("has_total AND alone IS NULL")
    single_rows = blocks.filter("alone IS NOT NULL")
    uncovered = salted_join(
        single_rows, totals.select(_SPAN_KEY), _SPAN_KEY, hash_salt("alone"), "anti"
    )
    failing_blocks = (
        totals.filter("n_broken > 0")
        .unionByName(uncovered)
        .selectExpr(
            "*",
            "aggregate(candidates.n, 0L, (a, b) -> a + b) AS n_candidates",
            "if(n_candidates = 1, candidates[0], NULL) AS it",
        )
    )
    findings = failing_blocks.selectExpr(
        *LOGICAL_TABLE_KEY,
        "first_row",
        "last_row",
        "n_broken",
        "n_candidates",
        "CASE n_candidates WHEN 0 THEN 'unexplained' WHEN 1 THEN 'located' ELSE 'ambiguous' END AS status",
        "it.logical_row",
        "it.col_idx",
        "it.change",
    )
    return materialize(findings)


def _summarize_blocks(rows: DataFrame) -> DataFrame:
    """Compute the correction ``candidates`` for each span.

    Whether a total covers a row is only known after aggregation, so a failing row also forms its own block (``alone``).
    Per-column aggregates avoid strings and structs, which would force Spark into a sort-based aggregation of all cells.
    """
    checked_rows = rows.select(
        *_SPAN_KEY, "logical_row", "is_total", unpack(_row_check())
    ).withColumn(
        "alone", expr("explode(if(excess != 0, array(NULL, logical_row), array(NULL)))")
    )
    cells = checked_rows.selectExpr("*", "posexplode(amounts) AS (col_idx, amount)")
    cells = cells.withColumn("sign", expr("signs[col_idx]"))
    column_stats = cells.groupBy(*_SPAN_KEY, "alone", "col_idx").agg(
        expr("min(logical_row) AS first_row"),
        expr("max(logical_row) AS last_row"),
        expr("bool_or(is_total) AS has_total"),
        expr("count_if(excess != 0) AS n_broken_rows"),
        expr(
            "max(if(is_total, amount, NULL)) - ifnull(sum(if(is_total, NULL, amount)), 0) AS gap"
        ),
        expr("count_if(sign IS NULL) AS n_free"),
        expr("min(if(sign IS NULL, logical_row, NULL)) AS free"),
        expr("min(if(sign * excess != 0, logical_row, NULL)) AS suspect"),
        expr("min(nullif(-sign * excess, 0)) AS change"),
    )
    summary = struct("col_idx", "gap", "n_free", "free", "suspect", "change")
    blocks = column_stats.groupBy(*_SPAN_KEY, "alone").agg(
        expr("min(first_row) AS first_row"),
        *(
            F.max(name).alias(name)
            for name in ("last_row", "has_total", "n_broken_rows")
        ),
        expr("max(n_broken_rows) + count_if(gap != 0) AS n_broken"),
        collect_list(when(expr("gap != 0 OR change != 0"), summary)).alias("failing"),
    )
    candidates = expr(f"array_compact(transform(failing, c -> {_CANDIDATES_SQL}))")
    return blocks.withColumn("candidates", candidates).drop("failing")


@built_once
def _row_check() -> Column:
    """Return a row's ``amounts`` and, if the row check applies, its three column ``signs`` and residual ``excess``."""

    def check_row(row: Column) -> Column:
        positions = [
            row["found"][list(WIN_COLUMNS).index(name)] - 1 for name in _ROW_CHECK_SIGNS
        ]
        terms = [get(row["amounts"], position) for position in positions]
        applies = (array_min(row["found"]) > 0) & (
            size(array_compact(array(*terms))) >= 2
        )
        signed = (
            coalesce(term if sign > 0 else -term, lit(0))
            for term, sign in zip(terms, _ROW_CHECK_SIGNS.values())
        )
        signs = map_from_arrays(
            array(*positions),
            lit(list(_ROW_CHECK_SIGNS.values())).cast("array<tinyint>"),
        )
        return record(
            amounts=row["amounts"],
            signs=when(applies, signs),
            excess=when(applies, sum(signed)),
        )

    return bind(
        record(
            amounts=transform("cells", parse_amount),
            found=find_label_positions(WIN_COLUMNS),
        ),
        check_row,
    )
