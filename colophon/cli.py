"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from colophon.plans import clusters, duplicates, ingestion, publishers, review
from colophon.queries.index import QUERIES
from colophon.session import build_session
from colophon.sources.folders import join
from colophon.sources.tables import write_parquet
from colophon.streaming import files, records, reviews
from colophon.streaming.job import StreamJob


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a predefined query on a catalogue directory and write it to ``output_dir/name``."""
    if name not in QUERIES:
        raise SystemExit(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    return write_parquet(QUERIES[name](spark, data_dir), join(output_dir, name))


COMMANDS: dict[str, Callable] = {
    "run": duplicates.archives_to_duplicates,
    "ingest": ingestion.ingest_archives,
    "check-archives": ingestion.report_archives,
    "load-archives": ingestion.load_archives,
    "load-csv": ingestion.load_csv_folder,
    "compact": ingestion.compact_parquet,
    "prepare": publishers.prepare_publishers,
    "profile": publishers.profile_publishers,
    "rank-groups": publishers.rank_identifier_groups,
    "upsert": publishers.upsert_publishers,
    "embed": clusters.embed_names,
    "reduce": clusters.reduce_embeddings,
    "project": clusters.project_embeddings,
    "cluster-vectors": clusters.cluster_vectors,
    "cluster": clusters.cluster_names,
    "tune": clusters.tune_clustering,
    "export-clusters": clusters.export_clusters,
    "match": duplicates.match_names,
    "find": duplicates.find_duplicates,
    "export-pairs": duplicates.export_accepted_pairs,
    "canonicalize": publishers.canonicalize_records,
    "plan-merges": publishers.plan_merges,
    "apply-merges": publishers.apply_merges,
    "sample-groups": review.sample_name_groups,
    "sample-pairs": review.draw_evaluation_splits,
    "sample-test": review.draw_test_set,
    "queue": review.queue_reviews,
    "audit-recall": review.audit_recall,
    "load-sheets": review.load_sheets,
    "score": review.score_sheets,
    "train": review.train_pair_classifier,
    "calibrate": review.calibrate_similarity,
    "watch-files": files.IngestFiles,
    "watch-publishers": records.DistinctPublishers,
    "watch-coverage": records.DailyCoverage,
    "watch-conflicts": records.NameConflicts,
    "watch-resolve": records.ResolvePublishers,
    "watch-latest": records.LatestRecords,
    "watch-precision": reviews.ReviewPrecision,
    "query": run_query,
}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    flag = "--" + name.replace("_", "-")
    if default is parameter.empty:
        parser.add_argument(name)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, default=default, action=argparse.BooleanOptionalAction
        )
    else:
        parser.add_argument(
            flag, default=default, type=type(default), help=f"default: {default}"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "colophon", description="Find duplicate publisher names."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=10, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        if inspect.isclass(job):
            subparser.add_argument(
                "--once", action="store_true", help="stop after catching up"
            )
            subparser.add_argument(
                "--partitions", type=int, help="partitions of shuffles and state"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("colophon").setLevel(logging.INFO)
    spark_conf = dict(item.split("=", 1) for item in args.pop("conf"))
    spark = build_session(args.pop("master"), spark_conf)
    job = COMMANDS[args.pop("command")]
    num_rows = args.pop("show")
    run_once = args.pop("once", False)
    num_partitions = args.pop("partitions", None)

    result = job(spark, **args)
    if isinstance(result, StreamJob):
        result = result.with_partitions(num_partitions)
        result = result.catch_up() if run_once else result.watch()
    if num_rows:
        result.show(num_rows, truncate=60)
