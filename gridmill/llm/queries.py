"""Queries that run each operator with production settings on the full tables of a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``),
``pages`` (``page_id``, ``url``, ``html``), ``embeddings`` (``vec_id``, ``embedding``, ``label``), ``benchmark``
(``item_id``, ``text``), ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) and ``files`` (``doc_id``,
``path``, ``text``) as ``<name>.parquet``. Only the tables that a job reads are required.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gridmill.llm import (
    conversations,
    embedding_dedup,
    html_extraction,
    language_model,
    lexical_search,
    licenses,
    minhash,
    mixing,
    packing,
    quality,
    token_counts,
    vector_search,
    warc,
)
from gridmill.workspace import new_folder

# Weights are assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(base_dir, name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix of the same size as the corpus."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()


def build_packed_pieces(
    docs: DataFrame, order: str | None = "doc_id", tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences and return each piece with its token ``ids`` and their checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, order=order
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus in ``doc_id`` order and return the position of each document piece."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    ).drop("ids")


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram tokenizer."""
    vocabulary = token_counts.load_unigram_vocabulary(
        get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the declared or inherited license of each file in the ``files`` table."""
    return licenses.scan_licenses(read_table(spark, data_dir, "files"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98 and return each one's degree and component."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's main counts, outcome and any rejecting rule."""
    docs = read_table(spark, data_dir, "documents")
    results = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus; the rest is ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 10).eqNullSafe(
        0
    )
    scores = language_model.score_documents(
        docs, language_model.train_language_model(docs.filter(~is_held_out))
    )
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    settings = minhash.MinHashSettings(shingle_words=4)
    return minhash.find_near_duplicate_texts(
        read_table(spark, data_dir, "documents"), settings
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output`` (default: a new working directory) and read the records back."""
    output_dir = output or new_folder(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_warc(spark, output_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def top_k_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by inner product, after quantizing to steps of 1/64."""
    quantized = vector_search.quantize("embedding", 64).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    return vector_search.find_top_k_vectors(
        vectors.filter("vec_id % 20 = 0"), vectors, 20, exclude_self=True
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item, as candidates for test set contamination."""
    items, docs = (
        read_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return lexical_search.search_documents(
        items, docs, 10, lexical_search.Bm25(k1_tenths=8, b_percent=75)
    )


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages after the minimum-cost edits that make user and assistant roles alternate."""
    return conversations.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )
