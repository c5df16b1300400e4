"""Performance metrics and validation checks for tables in gaming reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, lower, struct

from gridmill.functions.numbers import amount_value, is_amount, sum_amounts
from gridmill.functions.text import normalize_space
from gridmill.operators.combining import GAMING_COLUMNS, align_by_label
from gridmill.schemas import RECORD_KEY
from gridmill.workspace import materialize

# Column labels that reports use for coin-in minus coin-out.
WIN_LABELS = ("win", "net win")
WIN_COLUMNS = {**GAMING_COLUMNS, "printed": WIN_LABELS}

# Net win is ranked within logarithmic buckets, with this many buckets per factor of e.
_BUCKETS_PER_LOG_UNIT = 256


def theme_performance(tables: DataFrame, register: DataFrame) -> DataFrame:
    """Compute coin-in, coin-out, net win, hold and net win rank per month and game theme.

    Only records with a theme and both amounts are included. Documents with an unknown month are grouped under null.
    """
    coin_in = col("coin_in")
    coin_out = col("coin_out")
    valid_records = align_by_label(tables).filter(
        isnotnull("game_theme") & is_amount(coin_in) & is_amount(coin_out)
    )
    # Pre-aggregate per document so that even a very long document contributes one row per theme.
    by_document = valid_records.groupBy(
        "doc_id", normalize_space(lower("game_theme")).alias("theme")
    ).agg(
        count("*").alias("n_records"),
        sum_amounts(amount_value(coin_in)).alias("coin_in"),
        sum_amounts(amount_value(coin_out)).alias("coin_out"),
    )
    by_month = (
        by_document.join(register.select("doc_id", "report_month"), "doc_id", "left")
        .groupBy("report_month", "theme")
        .agg(
            expr("sum(n_records) AS n_records"),
            expr("count(*) AS n_docs"),
            expr("sum(coin_in) AS coin_in"),
            expr("sum(coin_out) AS coin_out"),
        )
    )
    # Subtraction needs one extra digit of precision; without the casts, Spark would reduce the scale.
    with_net_win = by_month.selectExpr(
        "*",
        "CAST(coin_in AS decimal(37,4)) - CAST(coin_out AS decimal(37,4)) AS net_win",
    )
    return _with_win_rank(
        materialize(
            with_net_win.selectExpr(
                "*", "try_divide(double(net_win), double(coin_in)) AS hold"
            )
        )
    )


def check_net_win(tables: DataFrame) -> DataFrame:
    """Compare each printed win with coin-in minus coin-out. A mismatch indicates a misread or shifted cell."""
    aligned = align_by_label(tables, WIN_COLUMNS)
    coin_in = col("coin_in")
    coin_out = col("coin_out")
    printed = col("printed")
    comparisons = aligned.filter(
        is_amount(coin_in) & is_amount(coin_out) & is_amount(printed)
    ).select(
        *RECORD_KEY,
        amount_value(printed).alias("printed"),
        (amount_value(coin_in) - amount_value(coin_out)).alias("computed"),
    )
    return comparisons.withColumn("agrees", expr("printed = computed"))


def _with_win_rank(themes: DataFrame) -> DataFrame:
    """Rank each month's themes without sorting a whole month in one task.

    Tied net wins are aggregated, ranked within narrow logarithmic buckets, and offset by the number
    of themes in higher buckets.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    win_counts = (
        themes.groupBy("report_month", "net_win")
        .count()
        .selectExpr(
            "*",
            f"floor(sign(net_win) * log1p(abs(net_win)) * {_BUCKETS_PER_LOG_UNIT}) AS band",
        )
    )
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy("report_month", "band")
        .orderBy(desc("net_win"))
        .rowsBetween(*preceding_rows)
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("report_month")
        .orderBy(desc("band"))
        .rowsBetween(*preceding_rows)
    )
    # Wrap the month in a struct to make the join key null-safe.
    month = struct("report_month").alias("month")
    buckets = (
        win_counts.groupBy("report_month", "band")
        .agg(F.sum("count").alias("size"))
        .select(month, "band", bucket_offset.alias("offset"))
    )
    ranks = (
        win_counts.select(month, "band", "net_win", offset_in_bucket.alias("ahead"))
        .join(buckets, ["month", "band"])
        .selectExpr(
            "month",
            "net_win",
            "int(1 + ifnull(offset, 0) + ifnull(ahead, 0)) AS win_rank",
        )
    )
    return (
        themes.select("*", month)
        .join(ranks, ["month", "net_win"])
        .select(*themes.columns, "win_rank")
    )
