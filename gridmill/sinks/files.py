"""Write text files from the executors, with file names derived from the data."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnotnull,
    left,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from gridmill.filesystem import Folder
from gridmill.sources.folder import read_file
from gridmill.workspace import materialize, materialize_and_count, repartition_by_keys

# Most file systems limit names to 255 bytes. At up to four bytes per character, one name part still fits after a hash.
MAX_FILE_NAME_LENGTH = 255
_NAME_PART_LENGTH = 56


def write_files(
    parts: DataFrame,
    location: str,
    path: Column | None = None,
    drafts_beside: bool = False,
) -> DataFrame:
    """Write files under ``location``, by default at their ``document_path``, and return their manifest.

    ``parts`` has one row per file part: ``doc_id``, ``file_name``, the part's ``text`` and
    ``n_records``, and its position ``part``, which is null for a single-part file. Any other
    columns must be file-level metadata. The manifest has one row per file with all columns except
    ``text`` and ``part``, plus the relative ``path`` and ``size_bytes``.

    Each part is written by the task that holds it, so a large file's rows are never shuffled to a single
    partition; the staged parts are then concatenated. Each file is written atomically. Parts and temporary
    files go in a hidden staging folder, which is left behind if the job is killed; ``drafts_beside`` puts
    that folder next to ``location`` instead of inside it.
    """
    folder = Folder.at(parts.sparkSession, location)
    parts_with_path = parts.withColumn(
        "path", document_path() if path is None else path
    )
    with (folder.parent() if drafts_beside else folder).drafts() as staging:
        written, n_staged = materialize_and_count(
            _write_parts(parts_with_path, folder, staging), isnotnull("part")
        )
        complete_files = written.filter("part IS NULL").drop("part", "piece")
        if not n_staged:
            return complete_files
        return complete_files.unionByName(
            materialize(_assemble(written.filter("part IS NOT NULL"), folder, staging))
        )


def with_file_content(
    manifest: DataFrame, location: str, name: str = "csv_text"
) -> DataFrame:
    """Read each file in a manifest from ``location`` and add its full content as column ``name``."""
    files = repartition_by_keys(manifest, "path").withColumn(
        "read", read_file(Folder.at(manifest.sparkSession, location), "path")
    )
    text = expr(
        "ifnull(string(read.file_bytes), raise_error(concat(path, ': ', read.read_error)))"
    )
    return files.withColumn(name, text).drop("read")


def document_path() -> Column:
    """Build the relative path of ``file_name`` in a per-document folder named by a hash of ``doc_id``.

    This prevents collisions between documents that produce the same file name. A name that exceeds the file
    system limit is split across parent folders, so the path with its slashes removed always ends in the
    full name. Only NUL characters, which no file system accepts, are replaced with ``_``.
    """
    digest = sha2("doc_id", 256)
    name = replace("file_name", lit("\0"), lit("_"))
    prefix_length = length(name) % _NAME_PART_LENGTH
    chunk_starts = sequence(prefix_length + 1, length(name), lit(_NAME_PART_LENGTH))
    chunks = transform(
        chunk_starts, lambda start: substring(name, start, _NAME_PART_LENGTH)
    )
    split_name = concat_ws("/", left(name, prefix_length), chunks)
    suffix = when(octet_length(name) > MAX_FILE_NAME_LENGTH, split_name).otherwise(
        concat(lit("/"), name)
    )
    return concat(substring(digest, 1, 3), lit("/"), substring(digest, 4, 29), suffix)


def _write_parts(parts: DataFrame, folder: Folder, staging: Folder) -> DataFrame:
    """Write single-part files to their ``path``, and all other parts to ``staging`` under the name ``piece``."""

    @arrow_udf("bigint")
    def write_part(paths: pa.Array, pieces: pa.Array, contents: pa.Array) -> pa.Array:
        files = zip(paths.to_pylist(), pieces.to_pylist(), contents)
        return pa.array(
            (staging if part_path else folder).write(
                part_path or path, [content.as_buffer()], staging
            )
            for path, part_path, content in files
        )

    return (
        parts.withColumn(
            "piece", concat(sha2("path", 256), lit("/"), col("part").cast("string"))
        )
        .withColumn(
            "size_bytes",
            write_part.asNondeterministic()(
                "path", "piece", col("text").cast("binary")
            ),
        )
        .drop("text")
    )


def _assemble(pieces: DataFrame, folder: Folder, staging: Folder) -> DataFrame:
    """Concatenate each file's staged parts into its ``path``, holding one part in memory at a time."""

    @arrow_udf("bigint")
    def concat_parts(paths: pa.Array, sources: pa.Array) -> pa.Array:
        files = zip(paths.to_pylist(), sources.to_pylist())
        return pa.array(
            [
                folder.write(path, map(staging.read, part_paths), staging)
                for path, part_paths in files
            ]
        )

    file_columns = pieces.drop("part", "piece", "n_records", "size_bytes").columns
    sorted_parts = sort_array(collect_list(struct("part", "piece")))["piece"]
    files = pieces.groupBy(file_columns).agg(
        F.sum("n_records").alias("n_records"), sorted_parts.alias("sources")
    )
    size_bytes = concat_parts.asNondeterministic()("path", "sources")
    return (
        repartition_by_keys(files, "path")
        .withColumn("size_bytes", size_bytes)
        .drop("sources")
    )
