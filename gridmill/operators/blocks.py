"""Per-document windows and joins that avoid data skew.

A single ledger can make up a large share of a corpus, so fragments are never partitioned by ``doc_id``
alone. Each document is split into *blocks* of consecutive pages. Windows and joins run within a block,
and only one small summary row per block carries state between blocks. Page numbers are 32-bit, which
bounds the number of summary rows per document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from gridmill.functions.arrays import total

PAGES_PER_BLOCK = 256
BLOCK_KEY = ["doc_id", "block"]

_ORDER_COLUMNS = ["page", "table_no"]
_NUM_SALTS = 1024


def page_block(page: str = "page") -> Column:
    """Return the block number for the SQL expression ``page``. Null pages map to block 0."""
    return expr(f"coalesce(floor(({page}) / {PAGES_PER_BLOCK}), 0)")


def hash_salt(*columns: str) -> Column:
    """Hash ``columns`` to one of ``_NUM_SALTS`` values, for salting a key shared by many documents."""
    return pmod(xxhash64(*columns), lit(_NUM_SALTS))


def replicate_per_block(
    per_document: DataFrame, pages: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Replicate each document's row for every ``block`` that the document has in ``pages``."""
    return (
        pages.select(key, page_block().alias("block"))
        .distinct()
        .join(per_document, key)
    )


def join_by_document(
    df: DataFrame,
    per_document: DataFrame,
    how: str = "left",
    pages: DataFrame | None = None,
    key: str = "doc_id",
) -> DataFrame:
    """Join ``df`` to a table with one row per document, salting the join key with the page block.

    Only long documents have their row replicated, so short ones add no overhead. Blocks are derived
    from ``df``, or from ``pages`` if given, which should be a cheaper source of the same pages.
    """
    replicated = replicate_per_block(per_document, df if pages is None else pages, key)
    return (
        df.withColumn("block", page_block())
        .join(replicated, [key, "block"], how)
        .drop("block")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a table with few rows per ``key``, using ``salt`` to spread skewed keys across partitions.

    Each ``lookup`` row is replicated only for the salts that occur with its key. ``df`` is read twice.
    """
    salted = df.withColumn("salt", salt)
    replicated = salted.select(*key, "salt").distinct().join(lookup, list(key))
    return salted.join(replicated, [*key, "salt"], how).drop("salt")


def add_row_offsets(
    fragments: DataFrame, n_rows: Column, maxima: Mapping[str, Column] | None = None
) -> DataFrame:
    """Deduplicate fragments and add each one's row offset in its document, ``rows_before``, and the document ``maxima``.

    Grids are shuffled once, by block, and deduplicated within each block. Document-level values come from
    one summary row per block, which requires reading ``fragments`` a second time.
    """
    maxima = maxima or {}
    blocks = fragments.withColumn("block", page_block())
    size = total(
        collect_set(struct(*_ORDER_COLUMNS, n_rows.alias("n"))),
        lambda fragment: fragment["n"],
    )
    summaries = blocks.groupBy(BLOCK_KEY).agg(
        size.alias("size"), *(F.max(v).alias(name) for name, v in maxima.items())
    )
    document_window = Window.partitionBy("doc_id")
    summaries = summaries.select(
        *BLOCK_KEY,
        (F.sum("size").over(document_window.orderBy("block")) - col("size")).alias(
            "rows_before"
        ),
        *(F.max(name).over(document_window).alias(name) for name in maxima),
    )

    block_window = Window.partitionBy(BLOCK_KEY).orderBy(_ORDER_COLUMNS)
    position = struct(*_ORDER_COLUMNS)
    return (
        blocks.withColumn(
            "is_repeat", lag(position).over(block_window).eqNullSafe(position)
        )
        .filter("NOT is_repeat")
        .withColumn("earlier", F.sum(n_rows).over(block_window) - n_rows)
        .join(summaries, BLOCK_KEY)
        .withColumn("rows_before", expr("rows_before + earlier"))
        .drop("block", "is_repeat", "earlier")
    )


def add_previous_page_value(
    fragments: DataFrame, value: Column, name: str
) -> DataFrame:
    """Add the ``value`` of the previous page's last fragment to the first fragment of each page.

    The column is null for all other fragments. The last page of each block is replicated to the next
    block so that ``lag`` can read it, and the copy is then dropped.
    """
    target_blocks = array_distinct(array(page_block(), page_block("page + 1L")))
    block_window = Window.partitionBy(BLOCK_KEY).orderBy(_ORDER_COLUMNS)
    is_adjacent = lag("page").over(block_window) == expr("page - 1L")
    return (
        fragments.withColumn("block", explode(target_blocks))
        .withColumn(name, when(is_adjacent, lag(value).over(block_window)))
        .filter(col("block") == page_block())
    )


def add_running_totals(
    fragments: DataFrame,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    restart: Column | None = None,
) -> DataFrame:
    """Compute running aggregates over each document's fragments, ordered by page and table number.

    ``restart`` splits a document into runs; the added ``run`` column counts the restarts so far. Each
    name in ``sums`` becomes the sum, and each name in ``latest`` the last non-null value, of its
    expression over the *preceding* fragments of the same run.

    ``fragments`` is read twice, so materialize it first if it is expensive to compute.
    """
    sums, latest = sums or {}, latest or {}
    if "block" not in fragments.columns:
        fragments = fragments.withColumn("block", page_block())
    block_window = Window.partitionBy(BLOCK_KEY).orderBy(_ORDER_COLUMNS)
    local_runs = fragments.withColumn(
        "run", lit(0) if restart is None else count_if(restart).over(block_window)
    )

    preceding = (
        Window.partitionBy(*BLOCK_KEY, "run")
        .orderBy(_ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_totals = local_runs.withColumns(
        {name: F.sum(value).over(preceding) for name, value in sums.items()}
        | {
            name: last(value, ignorenulls=True).over(preceding)
            for name, value in latest.items()
        }
    )
    # Rows before a block's first restart continue the last run of the previous block.
    totals = {
        name: expr(f"ifnull({name}, 0) + ifnull(if(run = 0, carried.{name}, 0), 0)")
        for name in sums
    }
    totals |= {
        name: expr(f"ifnull({name}, if(run = 0, carried.{name}, NULL))")
        for name in latest
    }
    totals["run"] = expr("run + ifnull(carried.runs, 0)")
    carryover = _compute_block_carryover(local_runs, sums, latest)
    return (
        local_totals.join(carryover, BLOCK_KEY, "left")
        .withColumns(totals)
        .drop("carried")
    )


def _compute_block_carryover(
    local_runs: DataFrame, sums: Mapping[str, Column], latest: Mapping[str, Column]
) -> DataFrame:
    """Return the previous block's final state for every block except a document's first."""
    position = struct(*_ORDER_COLUMNS)
    runs = local_runs.groupBy(*BLOCK_KEY, "run").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            max_by(value, when(value.isNotNull(), position)).alias(name)
            for name, value in latest.items()
        ),
    )
    document_window = Window.partitionBy("doc_id").orderBy("block")
    open_runs = (
        runs.groupBy(BLOCK_KEY)
        .agg(
            F.max("run").alias("restarts"),
            *(max_by(name, "run").alias(name) for name in [*sums, *latest]),
        )
        .withColumns(
            {
                "runs": F.sum("restarts").over(document_window),
                "next_block": lead("block").over(document_window),
            }
        )
    )
    run_window = Window.partitionBy("doc_id", "runs").orderBy("block")
    state = struct(
        "runs",
        *(F.sum(name).over(run_window).alias(name) for name in sums),
        *(last(name, ignorenulls=True).over(run_window).alias(name) for name in latest),
    )
    return open_runs.select(
        "doc_id", col("next_block").alias("block"), state.alias("carried")
    ).dropna(subset="block")
