"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage reads the previous stage's output and is materialized as Parquet, so losing an executor recomputes at
most one stage. See each operator's docstring for how it handles nulls, empty and long texts, duplicate rows and
empty tables. Extra columns pass through every stage unchanged, except the last.
"""

from pyspark.sql import DataFrame, SparkSession

from gridmill.llm import minhash, mixing, quality
from gridmill.llm.queries import SOURCE_WEIGHTS, build_packed_pieces, read_table
from gridmill.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the fixed quality rules and those learned from the ``labels`` table."""
    return quality.drop_low_quality_documents(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping each group's lowest ``doc_id``."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight to the input's total word count, with one row per sampled copy."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document pieces and their token ids into 4096-token sequences, preserving the order of the mix."""
    return build_packed_pieces(docs, order=None)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
