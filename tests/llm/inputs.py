"""Synthetic documents, pages and vectors, including edge cases that every operator must handle."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "files": "doc_id long, path string, text string",
    "vectors": "vec_id long, embedding array<long>",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Column names used by the operators, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "a.b",
    "block",
    "count",
    "counts",
    "digest",
    "document",
    "folder",
    "host",
    "kept",
    "key",
    "keys",
    "node",
    "payload",
    "pivot",
    "position",
    "queue",
    "row",
    "salt",
    "score",
    "shard",
    "size",
    "turn",
    "vector",
    "word",
    "x",
    "border",
    "fault",
    "floor",
    "id",
    "length",
    "rank",
    "segment",
    "terms",
    "tile",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Ünï cödé 😀 İ\x00x\r\n\r\nend. ",
    "x" * 20_000,
)

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qui ro su ta vé".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def generate_text(rng: random.Random, n_words: int, syllables=_SYLLABLES) -> str:
    """Generate random pseudo-words separated by spaces, punctuation and line breaks."""
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(n_words)
    )
    return "".join(words).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with random tokens."""
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, table_name, rows, partitions=3):
    """Build a DataFrame from tuples and add any ``CLASHING_COLUMNS`` not already in its schema."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows)).repartition(
        partitions
    )
    return df.select(
        "*",
        *(
            lit("extra").alias(column)
            for column in CLASHING_COLUMNS
            if column not in df.columns
        ),
    )


def write_tables(data_dir, **tables):
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read a Parquet table from ``data_dir`` as tuples matching its schema in ``SCHEMAS``."""
    columns = pq.read_table(
        f"{data_dir}/{table_name}.parquet",
        columns=StructType.fromDDL(SCHEMAS[table_name]).names,
    ).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def run_sql(statement, **tables):
    with duckdb.connect(
        config={"memory_limit": "2GB", "threads": 2, "temp_directory": ""}
    ) as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.execute(statement).fetchall()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
