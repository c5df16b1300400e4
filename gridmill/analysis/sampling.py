"""Stratified sampling of tables for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, struct, xxhash64

from gridmill.operators.blocks import join_by_document
from gridmill.schemas import FRAGMENT_KEY
from gridmill.workspace import materialize


def review_sample(
    outlines: DataFrame,
    register: DataFrame,
    reviews: DataFrame,
    per_stratum: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``per_stratum`` unreviewed fragments for each combination of ``series`` and ``has_header``.

    Fragments are ranked by a seeded hash of their key, so the sample does not depend on input
    order. Spark keeps only each task's top-ranked candidates per stratum before the shuffle.
    """
    reviewed = reviews.select(FRAGMENT_KEY).distinct()
    unreviewed = outlines.select(*FRAGMENT_KEY, "has_header").join(
        reviewed, FRAGMENT_KEY, "anti"
    )
    # Wrap the join key in a struct so that a null series still matches.
    candidates = join_by_document(
        materialize(unreviewed), register.select("doc_id", "series")
    ).select(struct("series", "has_header").alias("stratum"), *FRAGMENT_KEY)
    window = Window.partitionBy("stratum").orderBy(
        xxhash64(lit(seed), *FRAGMENT_KEY), *FRAGMENT_KEY
    )
    sampled = candidates.withColumn("sample_no", row_number().over(window)).filter(
        col("sample_no") <= per_stratum
    )
    stratum_sizes = candidates.groupBy("stratum").agg(count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").select(
        "stratum.*", "sample_no", "stratum_size", *FRAGMENT_KEY
    )
