"""Extract the main text of web pages using per-host wrapper induction.

One page with the host's most common structure serves as its template, and the full DOM tree of each distinct story
on the host is aligned to it by simple tree matching. The content aligned to each template node determines its role
(see ``wrappers``): constant nodes are boilerplate, and the node containing the variable text is the content slot.

Induction shuffles only skeletons (DOM trees without their text), and no task has to load all pages of a host.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)

from gridmill.llm.dom import HEADINGS, Node, match_trees, parse_page
from gridmill.llm.skew import join_skewed_groups
from gridmill.llm.words import rebatch_by_bytes, text_or_empty
from gridmill.llm.wrappers import NodeStats, assign_roles, extract_page_text
from gridmill.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

_TEMPLATE_CACHE_SIZE = 1024


def extract_main_text(
    pages: DataFrame, *, min_pages: int = 3, constant_share: float = 0.8
) -> DataFrame:
    """Extract each page's main text and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    The input needs ``page_id``, ``url`` and ``html`` columns. Character references are decoded, whitespace within
    a block is collapsed, and blocks are separated by a blank line. Text is boilerplate if it appears at the same
    position in at least ``min_pages`` of a host's distinct stories and in at least ``constant_share`` of them.
    A page that has no host or does not match its host's template is used as its own template.

    Null or empty HTML yields empty text, and there is no limit on page length or depth. Pages with the same
    headings and longest block, or with the same text, are deduplicated into one story and counted once. When choosing
    the template, ties between structures go to the one whose smallest page has more nodes, then the greater skeleton.
    Duplicate rows and rows with a null ``page_id`` are processed normally. Empty input returns no rows.
    """
    return apply_wrappers(
        pages,
        induce_wrappers(pages, min_pages=min_pages, constant_share=constant_share),
    )


def induce_wrappers(
    pages: DataFrame, *, min_pages: int = 3, constant_share: float = 0.8
) -> DataFrame:
    """Learn one wrapper per ``host`` and return its page count (``group_size``), JSON ``template`` and node ``roles``."""
    grouped_by_story = _build_skeletons(
        _with_hosts(pages).dropna(subset="host")
    ).groupBy("host", "story")
    stories = grouped_by_story.agg(
        count("*").alias("pages"),
        F.min(struct("nodes", "shape", "skeleton")).alias("least"),
    )
    stories = materialize(stories.select("host", "pages", "least.*"))

    # Use the smallest page of each shape, since it has the least non-template content.
    shapes = stories.groupBy("host", "shape").agg(
        count("*").alias("n"),
        F.sum("pages").alias("pages"),
        F.min(struct("nodes", "skeleton")).alias("smallest"),
    )
    hosts = shapes.groupBy("host").agg(
        F.sum("n").alias("group_size"),
        F.sum("pages").alias("pages"),
        F.max(struct("n", "smallest"))["smallest"]["skeleton"].alias("template"),
    )
    hosts = materialize(hosts)

    votes = _aggregate_node_votes(
        join_skewed_groups(
            stories.select("host", "skeleton"), hosts, "host", "skeleton"
        )
    )
    tallies = votes.groupBy("host", "node").agg(
        *(F.sum(name).alias(name) for name in ("size", "found", "same"))
    )
    tallies = tallies.groupBy("host").agg(
        collect_list(struct("node", "size", "found", "same")).alias("tallies")
    )
    quorum = greatest(lit(min_pages), col("group_size") * constant_share)

    @arrow_udf("string")
    def infer_roles(
        templates: pa.Array, host_tallies: pa.Array, quorums: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _infer_template_roles,
                templates.to_pylist(),
                host_tallies.to_pylist(),
                quorums.to_pylist(),
            ),
            pa.string(),
        )

    roles = infer_roles("template", "tallies", quorum).alias("roles")
    return hosts.join(tallies, "host").select(
        "host", col("pages").alias("group_size"), "template", roles
    )


def apply_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text like ``extract_main_text`` using existing ``wrappers``, which may be learned from other pages."""

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_template = lru_cache(_TEMPLATE_CACHE_SIZE)(_deserialize_skeleton)
        for chunk in rebatch_by_bytes(batches, "html"):
            rows = zip(
                *(chunk[name].to_pylist() for name in ("html", "template", "roles"))
            )
            texts = [
                extract_page_text(
                    parse_page(html), template and load_template(template), roles
                )
                for html, template, roles in rows
            ]
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    joined = join_skewed_groups(
        _with_hosts(pages), wrappers, "host", "page_id", "left"
    ).drop("host", "group_size")
    extracted = joined.mapInArrow(extract_text, "page_id long, url string, text string")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = nullif(
        lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)), lit("")
    ).alias("host")
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html"),
        host,
    )


def _serialize_skeleton(nodes: list[Node]) -> str:
    records = [
        [node.label, node.digest, node.size, len(node.children), node.mark]
        for node in nodes
    ]
    return json.dumps(records, separators=(",", ":"))


def _deserialize_skeleton(skeleton: str) -> list[Node]:
    """Parse a JSON skeleton and return its nodes in document order."""
    nodes, stack = [], []
    for label, digest, size, n_children, mark in reversed(json.loads(skeleton)):
        stack.append(
            Node(
                label,
                digest,
                size,
                tuple([stack.pop() for _ in range(n_children)]),
                "",
                mark,
            )
        )
        nodes.append(stack[-1])
    return nodes[::-1]


def _fingerprint_content(nodes: list[Node]) -> str:
    """Return a deduplication key that is stable when a story is served with a different date, counter or ad."""
    headings = [node.digest for node in nodes if node.tag in HEADINGS]
    return str(
        [
            *headings,
            (
                max(nodes, key=lambda node: len(node.text)).digest
                if headings
                else nodes[0].digest
            ),
        ]
    )


def _build_skeletons(pages: DataFrame) -> DataFrame:
    """Return each page's ``skeleton``, number of ``nodes``, content hash (``story``) and structure hash (``shape``)."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "html"):
            rows = []
            for html in chunk["html"].to_pylist():
                nodes = parse_page(html).walk()
                shape = " ".join(
                    sorted(
                        {
                            f"{node.label}>{child.label}"
                            for node in nodes
                            for child in node.children
                        }
                    )
                )
                rows.append(
                    {
                        "skeleton": _serialize_skeleton(nodes),
                        "nodes": len(nodes),
                        "shape": shape,
                        "story": _fingerprint_content(nodes),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows).append_column("host", chunk["host"])

    schema = "skeleton string, nodes long, shape string, story string, host string"
    parsed = pages.select("host", "html").mapInArrow(parse_batches, schema)
    return parsed.withColumns({name: xxhash64(name) for name in ("shape", "story")})


def _aggregate_node_votes(stories: DataFrame) -> DataFrame:
    """Compute partial sums per template ``node``: matches (``found``), their ``size`` and exact matches (``same``)."""

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_template = lru_cache(_TEMPLATE_CACHE_SIZE)(_deserialize_skeleton)
        for chunk in rebatch_by_bytes(batches, "skeleton"):
            tallies = defaultdict(lambda: [0, 0, 0])
            for host, template, skeleton in zip(*chunk.to_pydict().values()):
                nodes = load_template(template)
                matches = {
                    id(node): page_node
                    for node, page_node in match_trees(
                        nodes[0], _deserialize_skeleton(skeleton)[0]
                    )
                }
                for node_idx, node in enumerate(nodes):
                    if page_node := matches.get(id(node)):
                        tally = tallies[host, node_idx]
                        tally[0] += page_node.size
                        tally[1] += 1
                        tally[2] += page_node.digest == node.digest
            columns = [*zip(*tallies), *zip(*tallies.values())]
            yield pa.record_batch(
                columns, names=["host", "node", "size", "found", "same"]
            )

    pages = stories.select("host", "template", "skeleton")
    return pages.mapInArrow(
        count_matches, "host string, node long, size long, found long, same long"
    )


def _infer_template_roles(template: str, tallies: list[dict], quorum: float) -> str:
    nodes = _deserialize_skeleton(template)
    node_stats = {
        row["node"]: NodeStats(
            row["size"], row["found"] >= quorum, row["same"] >= quorum
        )
        for row in tallies
    }
    return assign_roles(
        nodes,
        [node_stats.get(node_idx, NodeStats(0)) for node_idx in range(len(nodes))],
    )
