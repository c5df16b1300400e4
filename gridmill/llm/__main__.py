"""``python -m gridmill.llm JOB DATA OUTPUT``: run one operator on a data directory and write its output."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridmill.llm import queries
from gridmill.session import build_session
from gridmill.workspace import scratch_scope

JOBS = {
    "count_tokens": queries.count_tokens,
    "extract_main_text": queries.extract_main_text,
    "judge_quality": queries.judge_quality,
    "mix_sources": queries.mix_sources,
    "near_duplicate_texts": queries.near_duplicate_texts,
    "near_duplicate_vectors": queries.near_duplicate_vectors,
    "pack_documents": lambda spark, data_dir: queries.build_packed_pieces(
        queries.read_table(spark, data_dir, "documents")
    ),
    "repair_conversations": queries.repair_conversations,
    "scan_licenses": queries.scan_licenses,
    "score_documents": queries.score_documents,
    "search_documents": queries.search_documents,
    "top_k_vectors": queries.top_k_vectors,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        prog="python -m gridmill.llm", description="Prepare text for language models."
    )
    parser.add_argument("job", choices=["archive_pages", *JOBS])
    parser.add_argument(
        "data", help="folder with the Parquet tables that the job reads"
    )
    parser.add_argument(
        "output",
        help="new folder for the result: Parquet, or WARC files for archive_pages",
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(master=args.master)
    with scratch_scope(spark):
        if args.job == "archive_pages":
            queries.archive_pages(spark, args.data, args.output).write.parquet(
                f"{args.output}/records"
            )
        else:
            JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
