"""Reports for choosing a detection strategy and tuning its tolerances for a corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    struct,
)

from gridmill.functions.arrays import bind, count_where, record, total, unpack
from gridmill.layout.cells import find_cells, group_cells
from gridmill.layout.edges import join_edges, snap_edges
from gridmill.layout.tables import placed_words, with_ruled_tables
from gridmill.layout.words import unruled_grid, filter_valid_boxes
from gridmill.operators.fragments import grid_width
from gridmill.options import DetectionSettings
from gridmill.schemas import PAGE_KEY


def compare_strategies(
    pages: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """Compare line-based and whitespace-based detection results for each page from ``page_geometry``."""

    def get_grid_size(grid: Column) -> Column:
        return record(unruled_rows=size(grid), unruled_cols=grid_width(grid))

    unruled = bind(
        filter_valid_boxes("words"),
        lambda words: unruled_grid(words, settings.text_tolerance),
    )
    return with_ruled_tables(pages, settings).select(
        *PAGE_KEY,
        size("words").alias("n_words"),
        count_where(placed_words()["cell_no"], isnotnull).alias("n_words_in_cells"),
        size("tables").alias("ruled_tables"),
        total("tables.rows", size).cast("int").alias("ruled_rows"),
        grid_width("tables.columns").alias("ruled_cols"),
        unpack(bind(unruled, get_grid_size)),
    )


def tolerance_sweep(
    pages: DataFrame,
    snap_tolerances: Sequence[float] = (0, 3),
    join_tolerances: Sequence[float] = (0, 3, 9),
    settings: DetectionSettings = DetectionSettings(),
) -> DataFrame:
    """Count each document's rules, cells and tables for every combination of snap and join tolerances.

    Tolerances are passed as columns, so each page's ``edges`` are read only once. On a cleanly drawn
    page most combinations produce identical rules, which are deduplicated before detecting cells and tables.
    """
    tolerance_cols = ["snap_tolerance", "join_tolerance"]
    results = (
        pages.withColumn("snap_tolerance", explode(lit(sorted(set(snap_tolerances)))))
        .transform(snap_edges, col("snap_tolerance"))
        .withColumn("join_tolerance", explode(lit(sorted(set(join_tolerances)))))
        .transform(join_edges, col("join_tolerance"), settings.edge_min_length)
        .groupBy(*PAGE_KEY, "rules")
        .agg(collect_list(struct(*tolerance_cols)).alias("trials"))
        .transform(find_cells, settings.intersection_tolerance)
        .transform(group_cells)
    )
    metric_sources = {"n_edges": "rules", "n_cells": "cells", "n_tables": "tables"}
    counts = results.select(
        "doc_id",
        "trials",
        *(size(array_col).alias(name) for name, array_col in metric_sources.items()),
    )
    by_trial = counts.select("*", inline("trials")).groupBy("doc_id", *tolerance_cols)
    return by_trial.agg(*(F.sum(name).alias(name) for name in metric_sources))
