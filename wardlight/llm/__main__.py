"""Command-line interface for the corpus jobs: `python -m wardlight.llm JOB --data FOLDER --output TABLE`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlight.llm import queries
from wardlight.llm.decontamination import decontaminate, match_benchmark
from wardlight.llm.fill_in_middle import fill_in_middle
from wardlight.llm.warc import write_archive
from wardlight.session import get_session
from wardlight.sources.tables import write_table


def _decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove documents that share a word 10-gram with any benchmark item."""
    return decontaminate(
        *(
            queries.read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def _report_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, report how many of its word 10-grams occur in the corpus and which document has most."""
    tables = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    return match_benchmark(*tables).by_item()


def _apply_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the documents for fill-in-the-middle (FIM) training."""
    return fill_in_middle(
        queries.read_corpus_table(spark, data_dir, "documents"), queries.FIM_SETTINGS
    )


JOBS = {
    "extract": queries.page_texts,
    "languages": queries.document_languages,
    "licenses": queries.document_licenses,
    "toxicity": queries.document_toxicity,
    "exact-copies": queries.exact_duplicates,
    "near-copies": queries.near_duplicates,
    "neighbours": queries.nearest_neighbours,
    "mix": queries.source_mix,
    "pack": queries.training_batches,
    "contamination": queries.benchmark_contamination,
    "decontaminate": _decontaminate_documents,
    "leaked-items": _report_leaked_items,
    "clusters": queries.embedding_clusters,
    "infill": _apply_fill_in_middle,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m wardlight.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    descriptions = {name: job.__doc__ for name, job in JOBS.items()} | {
        "archive": "All pages as a new WARC archive."
    }
    for name, description in descriptions.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder of the tables, each named <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="where to store the result"
        )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or get_session()
    if args.job == "archive":
        write_archive(queries.read_corpus_table(spark, args.data, "pages"), args.output)
    else:
        write_table(JOBS[args.job](spark, args.data), args.output)


if __name__ == "__main__":
    main()
