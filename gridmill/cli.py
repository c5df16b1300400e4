"""Extract, repair and export the tables of PDF reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridmill.learning.role_sequences import load_role_model
from gridmill.options import (
    AXIS_STRATEGIES,
    HEADER_MODES,
    PAGE_GAPS,
    DetectionSettings,
    RepairOptions,
)
from gridmill.plans.export import ExportOptions, export_corpus
from gridmill.plans.extraction import DECODERS, parse_page_ranges
from gridmill.plans.records import extract_clean_records, extract_raw_records
from gridmill.plans.resume import ResumableExport
from gridmill.plans.selected_pages import read_selected_pages
from gridmill.queries import (
    documents,
    exports,
    geometry,
    inputs,
    models,
    passes,
    records,
    reissues,
    reports,
)
from gridmill.session import build_session
from gridmill.sources.documents import scan_documents
from gridmill.sources.folder import FILES_PER_BATCH, read_folder
from gridmill.sources.tables import stream_table
from gridmill.streaming.documents import ExportStream, ReissueStream
from gridmill.streaming.job import await_all
from gridmill.streaming.monitoring import DailyIntakeStream, OverdueStream
from gridmill.streaming.stitching import StitchStream
from gridmill.streaming.tables import RepairStream
from gridmill.workspace import scratch_scope

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        documents,
        geometry,
        passes,
        records,
        exports,
        reissues,
        reports,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each streaming job with the tables it reads, in the order its ``start`` takes them.
STREAMS = {
    "repair": (RepairStream, ["raw_tables"]),
    "stitch": (StitchStream, ["raw_tables"]),
    "intake": (DailyIntakeStream, ["raw_tables"]),
    "overdue": (OverdueStream, ["report_docs", "raw_tables"]),
    "reissues": (ReissueStream, ["report_reissues"]),
}

RECORD_JOBS = {"raw": extract_raw_records, "clean": extract_clean_records}

_REPAIR_FLAGS = [field.name for field in fields(RepairOptions) if field.type is bool]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridmill").setLevel(logging.INFO)
    arguments.run(
        SparkSession.getActiveSession() or build_session(master=arguments.master),
        arguments,
    )


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write one CSV per table and one per document for a folder of PDFs."""
    options = _export_options(spark, arguments)
    inventory = _inventory(spark, arguments)
    with scratch_scope(spark):
        run = export_corpus(
            spark, arguments.input, arguments.output, options, inventory
        )
    print(
        f"{run.folder}: {run.manifest.count()} files written, {run.quarantine.count()} documents quarantined"
    )


def _extract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the untouched or lightly cleaned rows of a folder of PDFs to the table OUTPUT/records."""
    job = RECORD_JOBS[arguments.name]
    run = job(
        spark,
        arguments.input,
        arguments.output,
        _inventory(spark, arguments),
        **_decoding_options(arguments),
    )
    print(
        f"{run.n_tables} tables, {run.records.count()} records, {run.quarantine.count()} documents quarantined"
    )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export the PDFs that are new in a drop folder, each exactly once."""
    job = ExportStream(spark, arguments.output, arguments.interval)
    inventory = partial(_inventory, spark, arguments) if arguments.inventory else None
    await_all(
        job.watch(
            arguments.input,
            _export_options(spark, arguments),
            arguments.files_per_batch,
            inventory,
        )
    )


def _scan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List a drop folder, telling which files are worth decoding and why the others are not."""
    with scratch_scope(spark):
        files = read_folder(spark, arguments.input, _inventory(spark, arguments))
        scan_documents(files).write.parquet(arguments.output)


def _pages(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the words of some pages of a folder of PDFs to the table OUTPUT/pages, decoding no other page."""
    parse_page_ranges(spark, arguments.pages)
    profile = spark.sql(
        "SELECT 0L AS profile_id, :pages AS page_spec", {"pages": arguments.pages}
    )
    with scratch_scope(spark):
        pages = read_selected_pages(
            spark,
            arguments.input,
            profile,
            arguments.output,
            _inventory(spark, arguments),
        )
        pages.drop("profile_id").write.parquet(f"{arguments.output}/pages")


def _resume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export a data folder's decoded tables as CSV, continuing where an earlier start stopped."""
    export = ResumableExport(spark, arguments.output, _repair_options(spark, arguments))
    export.run(
        inputs.fragments(spark, arguments.input), arguments.waves, arguments.stop_after
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on a data folder and write its rows to OUTPUT/result."""
    query = QUERIES[arguments.name]
    offered = {
        "output": arguments.output,
        "name": arguments.table_name,
        "labels": arguments.labels,
    }
    offered["settings"] = DetectionSettings(
        **{gap: getattr(arguments, gap) for gap in PAGE_GAPS}
    )
    taken = {
        name: value
        for name, value in offered.items()
        if value and name in inspect.signature(query).parameters
    }
    with scratch_scope(spark):
        query(spark, arguments.input, **taken).write.parquet(
            f"{arguments.output}/result"
        )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in INPUT/<table>."""
    job_type, tables = STREAMS[arguments.name]
    streams = (
        stream_table(
            spark, f"{arguments.input}/{name}", name, arguments.files_per_batch
        )
        for name in tables
    )
    job = job_type(spark, arguments.output, arguments.interval)
    options = (
        [_repair_options(spark, arguments)]
        if "options" in inspect.signature(job.start).parameters
        else []
    )
    await_all(job.start(*streams, *options))


def _repair_options(
    spark: SparkSession, arguments: argparse.Namespace
) -> RepairOptions:
    model = (
        load_role_model(spark, arguments.role_model) if arguments.role_model else None
    )
    skipped = dict.fromkeys(arguments.skip, False)
    chosen = {
        name: getattr(arguments, name)
        for name in ("header", "header_rows", "max_misread")
    }
    return RepairOptions(role_model=model, **chosen, **skipped)


def _decoding_options(arguments: argparse.Namespace) -> dict:
    given = {
        field.name: getattr(arguments, field.name)
        for field in fields(DetectionSettings)
    }
    settings = {name: value for name, value in given.items() if value is not None}
    return {
        "decoder": arguments.decoder,
        "settings": settings,
        "pages": arguments.pages,
    }


def _export_options(
    spark: SparkSession, arguments: argparse.Namespace
) -> ExportOptions:
    merging = {
        "merge_across_pages": arguments.merge_across_pages,
        "align_columns": arguments.align_columns,
    }
    return ExportOptions(
        **_decoding_options(arguments),
        repair=_repair_options(spark, arguments),
        **merging,
    )


def _inventory(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(arguments.inventory) if arguments.inventory else None


def _parser() -> argparse.ArgumentParser:
    repair = argparse.ArgumentParser(add_help=False)
    repair.add_argument("--header", choices=HEADER_MODES, default=RepairOptions.header)
    repair.add_argument(
        "--header-rows",
        type=int,
        default=1,
        metavar="ROWS",
        help="allow banners and group labels",
    )
    repair.add_argument(
        "--skip",
        nargs="+",
        choices=_REPAIR_FLAGS,
        default=[],
        help="repair passes to leave out",
    )
    repair.add_argument(
        "--max-misread",
        type=int,
        default=0,
        metavar="EDITS",
        help="mend titles and marker labels",
    )
    repair.add_argument(
        "--role-model",
        metavar="FOLDER",
        help="fold rows by what the query merge_rows_by_role saved",
    )

    decoding = argparse.ArgumentParser(add_help=False)
    decoding.add_argument("--decoder", choices=DECODERS, default=ExportOptions.decoder)
    decoding.add_argument("--pages", help="pages to read, such as '1, 3-4'")
    decoding.add_argument(
        "--merge-across-pages",
        action="store_true",
        help="one file per page-spanning table",
    )
    decoding.add_argument(
        "--align-columns",
        action="store_true",
        help="the same, even if a page's columns shift",
    )
    for field in fields(DetectionSettings):
        kind = (
            {"type": float, "metavar": "POINTS"}
            if field.type is float
            else {"choices": AXIS_STRATEGIES}
        )
        decoding.add_argument(f"--{field.name.replace('_', '-')}", **kind)

    listing = argparse.ArgumentParser(add_help=False)
    listing.add_argument(
        "--inventory",
        help="a Parquet table whose doc_id lists the files, to spare listing INPUT",
    )

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )

    parser = argparse.ArgumentParser(prog="gridmill", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            parents=parents,
            help=run.__doc__,
            description=run.__doc__,
        )
        if names:
            added.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        added.add_argument("input", metavar="INPUT")
        added.add_argument("output", metavar="OUTPUT")
        added.set_defaults(run=run)
        return added

    command(_export, decoding, repair, listing)
    command(_extract, decoding, listing, names=list(RECORD_JOBS))
    watch = command(_watch, decoding, repair, streaming, listing)
    watch.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    command(_scan, listing)
    command(_pages, listing).add_argument(
        "--pages", default="all", help="pages to read, such as '1, 3-4'"
    )
    query = command(_query, names=list(QUERIES))
    query.add_argument("--table-name", help="the catalog table that the query replaces")
    query.add_argument(
        "--labels", nargs="+", help="the header that to_named_table publishes"
    )
    for gap in PAGE_GAPS:
        flag = f"--{gap.replace('_', '-')}"
        default = getattr(DetectionSettings, gap)
        query.add_argument(
            flag,
            type=float,
            default=default,
            help="for extract_page_regions and page_blocks",
        )
    command(_stream, streaming, repair, names=list(STREAMS)).add_argument(
        "--files-per-batch", type=int
    )
    resume = command(_resume, repair)
    resume.add_argument(
        "--waves", type=int, default=8, help="how many times progress is recorded"
    )
    resume.add_argument(
        "--stop-after",
        type=int,
        metavar="WAVES",
        help="leave the rest for a later start",
    )
    return parser
