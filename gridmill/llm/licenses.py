"""Detect the license of every file in a directory tree, using only built-in Spark functions.

``license_matching`` compares headers, notices and license files with templates. A file that declares no license
inherits one from the license files in the nearest enclosing folder, resolved by joining on path prefixes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from gridmill.llm.license_matching import PassageScope, TemplateIndex
from gridmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from gridmill.llm.skew import compute_group_stats, join_skewed_groups
from gridmill.llm.words import text_or_empty
from gridmill.workspace import materialize

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser|lib))?$"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    min_similarity: float = 0.75
) -> DataFrame:
    """Return the ``license`` and its ``origin`` for every row of ``files`` (``doc_id``, ``path``, ``text``).

    A file matches a wording in ``templates`` if every clause has a cosine ``similarity`` of at least
    ``min_similarity`` with a line, sentence or paragraph. Each clause is attributed to the longest fully matched
    wording, so BSD-3-Clause text is not also reported as BSD-2-Clause. ``origin`` is one of:

    - ``license_file``: a whole-file match takes precedence, and single lines count only if no longer passage
      matches. A license file with no match is ``unknown``, as are the files that inherit from it.
    - ``notice``: any other file that declares a license. A notice for a version or variant with no template is
      ``unknown``. A recognized license takes precedence over ``unknown``, followed by "all rights reserved".
    - ``inherited``: taken from ``inherited_from``, the nearest enclosing folder that contains license files.
    - ``none``: no license was found.

    Multiple licenses are joined with ``AND`` in code point order. A one-word name such as ``mit`` needs a second
    term from the template, unless it is the entire content of a license file.

    Texts are never truncated, and a null or empty text declares no license. If a passage matches two licenses
    equally well, the tie is broken by name. A file with a null path inherits nothing. Duplicate rows and rows with a
    null ``doc_id`` are processed like any other. Empty input gives an empty result.
    """
    index = TemplateIndex(files.sparkSession, templates, min_similarity)
    path = regexp_replace(col("path").cast("string"), r"^(?:\.?/)+|(?<=/)/+", "")
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    df = files.select(
        "doc_id",
        "path",
        regexp_replace(path, r"/?[^/]*\z", "").alias("folder"),
        is_license_file.alias("is_license_file"),
        index.statements(text_or_empty(), is_license_file).alias("statements"),
    )
    # Materialize to storage so the generated row ids stay stable.
    df = materialize(df.withColumn("row", monotonically_increasing_id()))
    # Avoid a broadcast join: the findings grow with the input and are already partitioned by row.
    findings = _select_strongest_findings(
        _resolve_findings(index.nearest_templates(df))
    ).hint("shuffle_hash")
    df = df.drop("statements").join(findings, "row", "left")
    declared_licenses = coalesce(
        "named", when(col("is_license_file"), array(lit(UNKNOWN)))
    )
    df = materialize(df.withColumn("named", declared_licenses))

    should_inherit = col("named").isNull()
    origin = (
        when(
            ~should_inherit,
            when(col("is_license_file"), "license_file").otherwise("notice"),
        )
        .when(col("nearest").isNotNull(), "inherited")
        .otherwise("none")
    )
    return join_skewed_groups(
        df, _find_nearest_license_folders(df), "folder", "row", "left"
    ).select(
        "doc_id",
        "path",
        _build_license_expression(coalesce("named", "nearest.named")).alias("license"),
        origin.alias("origin"),
        when(should_inherit, col("nearest.similarity"))
        .otherwise(col("similarity"))
        .alias("similarity"),
        when(should_inherit, col("nearest.ancestor")).alias("inherited_from"),
    )


def _resolve_findings(matches: DataFrame) -> DataFrame:
    """Resolve each statement to the ``license`` of the longest fully matched wording it belongs to."""
    n_matched_clauses = size(
        collect_set("template").over(Window.partitionBy("row", "license", "wording"))
    )
    finding = struct(
        (-col("n_clauses")).alias("brevity"),
        when(col("agrees"), col("license")).otherwise(UNKNOWN).alias("license"),
        "extent",
        "similarity",
    )
    full_matches = matches.withColumn("clauses_held", n_matched_clauses).filter(
        "clauses_held = n_clauses"
    )
    best_matches = full_matches.groupBy("row", "is_license_file", "statement").agg(
        F.min(finding).alias("finding")
    )
    return best_matches.select("row", "is_license_file", "finding.*")


def _select_strongest_findings(findings: DataFrame) -> DataFrame:
    """Return the licenses (``named``) and maximum ``similarity`` of each row's highest-priority findings."""
    is_license_file = col("is_license_file")
    name = col("license")
    priority = (
        when(name == ALL_RIGHTS_RESERVED, len(PassageScope) + 1)
        .when(name == UNKNOWN, len(PassageScope))
        .when(is_license_file, col("extent"))
        .otherwise(int(PassageScope.PASSAGE))
    )
    # Many licenses start with "All rights reserved", so ignore it in a license file unless it is a whole-file match.
    is_preamble = (
        is_license_file
        & (name == ALL_RIGHTS_RESERVED)
        & (col("extent") != int(PassageScope.FILE))
    )
    ranked = findings.filter(~is_preamble).withColumn(
        "rank", rank().over(Window.partitionBy("row").orderBy(priority))
    )
    top_ranked = ranked.filter("rank = 1").groupBy("row")
    return top_ranked.agg(
        collect_set("license").alias("named"), F.max("similarity").alias("similarity")
    )


def _find_nearest_license_folders(files: DataFrame) -> DataFrame:
    """Return each ``folder`` with its file count and the ``nearest`` ancestor (or itself) that has a license file."""
    folder_licenses = files.filter("is_license_file").select(
        "folder", explode("named").alias("license"), "similarity"
    )
    folder_licenses = folder_licenses.groupBy(col("folder").alias("ancestor")).agg(
        collect_set("license").alias("named"), F.max("similarity").alias("similarity")
    )
    folders = materialize(compute_group_stats(files.dropna(subset="folder"), "folder"))
    prefixes = "transform(sequence(0, size(split(folder, '/'))), depth -> substring_index(folder, '/', depth))"
    folder_ancestors = folders.select(
        "folder", explode(array_distinct(expr(prefixes))).alias("ancestor")
    )
    ancestor_licenses = compute_group_stats(folder_ancestors, "ancestor").join(
        folder_licenses, "ancestor", "left"
    )
    candidates = join_skewed_groups(
        folder_ancestors, ancestor_licenses, "ancestor", "folder"
    )
    nearest_ancestor = max_by(
        struct("ancestor", "named", "similarity"), length("ancestor")
    ).alias("nearest")
    return folders.join(
        candidates.dropna(subset="named").groupBy("folder").agg(nearest_ancestor),
        "folder",
        "left",
    )


def _build_license_expression(licenses: Column) -> Column:
    granted = array_remove(licenses, ALL_RIGHTS_RESERVED)
    return array_join(
        sort_array(when(size(granted) > 0, granted).otherwise(licenses)), " AND "
    )
