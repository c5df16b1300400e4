"""Parse the amounts in repaired tables as exact decimals, reconcile totals and compute summary statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    transform,
)

from gridmill.functions.arrays import count_where, flat_map, record, runs
from gridmill.functions.numbers import AMOUNT_TYPE, amount_value, is_amount, sum_amounts
from gridmill.functions.titles import is_total_row
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.operators.fragments import explode_labelled_cells
from gridmill.operators.stitching import chain_unsorted, stitched_records
from gridmill.schemas import LOGICAL_TABLE_KEY, RECORD_KEY
from gridmill.workspace import materialize, materialize_and_count

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Amounts below this magnitude have at most 15 digits and round-trip through a double without precision loss.
_MAX_EXACT_DOUBLE_AMOUNT = 1e11


def parse_amounts(tables: DataFrame) -> DataFrame:
    """Return one row per amount cell, with its source position, ``label`` and exact ``amount``."""
    cell = col("cell")
    return (
        explode_labelled_cells(tables)
        .filter(is_amount(cell))
        .select(*RECORD_KEY, "col_idx", "label", amount_value(cell).alias("amount"))
    )


def reconcile_totals(tables: DataFrame) -> DataFrame:
    """Compare each amount in a total row with the sum of its column since the previous total.

    Totals are tracked across page breaks. Each row is tagged with the number of preceding totals in
    its logical table, which reduces the check to a plain aggregation regardless of table length.
    """
    return compare_totals(assign_total_spans(tables))


def assign_total_spans(tables: DataFrame) -> DataFrame:
    """Return the stitched records with an ``is_total`` flag and ``span``, the number of preceding total rows."""

    def tag_with_span(run: Column, n_totals: Column) -> Column:
        return transform(
            run, lambda cells: record(cells=cells, span=col("totals_before") + n_totals)
        )

    chained = chain_unsorted(
        tables,
        sums={"totals_before": lambda records: count_where(records, is_total_row)},
    )
    tagged_records = flat_map(
        runs("records", lambda previous, _: is_total_row(previous)), tag_with_span
    )
    cells = col("cells.cells")
    span = col("cells.span")
    rows = stitched_records(chained.withColumn("records", tagged_records))
    return rows.withColumns(
        {"cells": cells, "is_total": is_total_row(cells), "span": span}
    )


def compare_totals(spans: DataFrame) -> DataFrame:
    """Run the ``reconcile_totals`` check on the output of ``assign_total_spans``."""
    cells = spans.select(
        *LOGICAL_TABLE_KEY,
        "logical_row",
        "span",
        "is_total",
        posexplode("cells").alias("col_idx", "cell"),
    )
    amounts = cells.filter(is_amount(col("cell"))).withColumn(
        "amount", amount_value(col("cell"))
    )
    spans = amounts.groupBy(*LOGICAL_TABLE_KEY, "span", "col_idx").agg(
        expr("max(if(is_total, logical_row, NULL)) AS logical_row"),
        expr("max(if(is_total, amount, NULL)) AS printed"),
        sum_amounts(expr("if(is_total, 0, amount)")).alias("computed"),
        expr("count_if(NOT is_total) AS n_amounts"),
    )
    return spans.filter("printed IS NOT NULL").selectExpr(
        *LOGICAL_TABLE_KEY,
        "logical_row",
        "col_idx",
        "printed",
        "computed",
        "n_amounts",
        "printed = computed AS agrees",
    )


def approx_amount_quantiles(
    amounts: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute the count, range and approximate quantiles of ``parse_amounts`` output per lowercase label.

    Each estimate is an actual amount for that label, with a relative rank error of at most about
    ``1 / accuracy``. Only one sketch per label and task is shuffled.
    """
    amounts = amounts.selectExpr("lower(label) AS label", "amount")
    label_stats = amounts.groupBy("label").agg(
        expr("count(*) AS n_amounts"),
        expr("min(amount) AS min_amount"),
        expr("max(amount) AS max_amount"),
        percentile_approx(
            expr("double(amount)"), list(quantiles.values()), accuracy
        ).alias("estimates"),
    )
    is_inexact = exists(
        "estimates", lambda estimate: F.abs(estimate) >= _MAX_EXACT_DOUBLE_AMOUNT
    )
    summary, n_inexact = materialize_and_count(label_stats, is_inexact)
    exact = summary.filter(~is_inexact).withColumn(
        "estimates", col("estimates").cast(f"array<{AMOUNT_TYPE}>")
    )
    if n_inexact:
        exact = exact.unionByName(
            _restore_exact_amounts(
                summary.filter(is_inexact), amounts, list(quantiles.values())
            )
        )
    return exact.selectExpr(
        "* EXCEPT (estimates)",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def _restore_exact_amounts(
    summary: DataFrame, amounts: DataFrame, probabilities: list[float]
) -> DataFrame:
    """Run a second pass to recover exact amounts for estimates that lost precision as doubles.

    A bounded number of distinct amounts round to each estimate. Select the first one whose cumulative
    count reaches the target rank.
    """
    targets = summary.select(
        "label", "n_amounts", posexplode("estimates").alias("slot", "estimate")
    )
    candidates = (
        salted_join(
            materialize(amounts.groupBy("label", "amount").count()),
            targets,
            ["label"],
            hash_salt("amount"),
        )
        .filter("double(amount) <= estimate")
        .groupBy(
            "label",
            "slot",
            "n_amounts",
            expr("if(double(amount) = estimate, amount, NULL) AS amount"),
        )
        .agg(F.sum("count").alias("count"))
    )
    rank = F.sum("count").over(Window.partitionBy("label", "slot").orderBy("amount"))
    exact_estimates = (
        candidates.withColumn(
            "reached", rank >= col("n_amounts") * get(lit(probabilities), "slot")
        )
        .groupBy("label", "slot")
        .agg(expr("ifnull(min(if(reached, amount, NULL)), max(amount)) AS amount"))
        .groupBy("label")
        .agg(expr("sort_array(collect_list((slot, amount))).amount AS estimates"))
    )
    return summary.drop("estimates").join(exact_estimates, "label")
