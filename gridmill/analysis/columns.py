"""Column profiling for repaired tables: type inference and cardinality estimation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lower,
    posexplode,
    size,
    transform,
    when,
)

from gridmill.functions.arrays import bind, count_where, record
from gridmill.functions.numbers import is_amount, is_iso_date
from gridmill.functions.text import non_blank_cells
from gridmill.operators.fragments import column_values
from gridmill.operators.stitching import (
    assign_logical_tables,
    metric_value,
    with_metrics,
    with_link_metadata,
)
from gridmill.schemas import LOGICAL_TABLE_KEY
from gridmill.workspace import materialize

# A column is assigned the first of these types that matches at least ``TYPED_PERCENT`` percent of its values.
TYPE_COUNTS = {"integer": "n_integers", "decimal": "n_amounts", "date": "n_dates"}
TYPED_PERCENT = 90


def infer_column_types(tables: DataFrame) -> DataFrame:
    """Infer the type of each column in each logical table, and return it with the supporting counts.

    Rows with a single value are titles or notes and are excluded. Counts are pre-aggregated per
    fragment, so only the counts are materialized and shuffled.
    """
    fragment_counts = with_metrics(
        with_link_metadata(tables), {"counts": _counts_by_column}
    ).drop("records")
    per_fragment = assign_logical_tables(materialize(fragment_counts)).select(
        *LOGICAL_TABLE_KEY,
        "labels",
        posexplode(metric_value("counts")).alias("col_idx", "counts"),
    )
    counts = per_fragment.groupBy(
        *LOGICAL_TABLE_KEY, "col_idx", get("labels", "col_idx").alias("label")
    ).agg(
        *(
            F.sum(f"counts.{name}").alias(name)
            for name in ("n_values", *TYPE_COUNTS.values())
        )
    )
    column_type = when(col("n_values") == 0, "empty")
    for name, count_col in TYPE_COUNTS.items():
        column_type = column_type.when(
            expr(f"100 * {count_col} >= {TYPED_PERCENT} * n_values"), name
        )
    return counts.withColumn("column_type", column_type.otherwise("text"))


def approx_column_cardinality(tables: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Return the value count and approximate distinct count for each lowercase label.

    Uses a HyperLogLog sketch with ``2 ** sketch_bits`` buckets; the default gives about 1% relative error.
    """
    columns = transform(
        "labels",
        lambda label, i: record(label=lower(label), values=column_values("records", i)),
    )
    values = tables.select(inline(columns)).selectExpr(
        "label", "explode(values) AS value"
    )
    return values.groupBy("label").agg(
        count("*").alias("n_values"),
        hll_sketch_estimate(hll_sketch_agg("value", sketch_bits)).alias(
            "approx_distinct"
        ),
    )


def _counts_by_column(records: Column) -> Column:
    def count_types_per_column(rows: Column) -> Column:
        return transform(
            "labels", lambda _, i: bind(column_values(rows, i), _type_counts)
        )

    return bind(
        F.filter(records, lambda row: size(non_blank_cells(row)) >= 2),
        count_types_per_column,
    )


def _type_counts(values: Column) -> Column:
    def build_counts(amounts: Column) -> Column:
        return record(
            n_values=size(values),
            n_integers=count_where(amounts, lambda amount: ~amount.contains(".")),
            n_amounts=size(amounts),
            n_dates=count_where(values, is_iso_date),
        )

    return bind(F.filter(values, is_amount), build_counts)
