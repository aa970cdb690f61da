"""Run a tablework job. Tables are given as paths of Parquet or .csv data, topics as a folder or a kafka:// address."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.cycles import find_deadlocks
from tablework.operators.nonces import search_nonces
from tablework.plans.calories import jobs as calories
from tablework.plans.calories.dataset import CalorieData
from tablework.plans.crops import countries, merge, totals
from tablework.plans.documents import inverted_index
from tablework.plans.events.series import compute_series_features
from tablework.plans.experience import importance, levels, tuning
from tablework.plans.exploration import analyses
from tablework.plans.gym import members, reports
from tablework.plans.housing import prices, sites
from tablework.plans.journal import entries, views
from tablework.plans.ledger import changes, request_stream, users, validation, waits
from tablework.plans.ledger.reports import get_top_categories
from tablework.plans.matrices import jobs as matrices
from tablework.plans.reports import delivery
from tablework.plans.retail import customers, order_lines
from tablework.plans.weather import (
    dashboard,
    ingest,
    live,
    rain_models,
    system,
    trend_stream,
    trends,
)
from tablework.plans.xray import conversion, evolution, manifest, pixel_store, training
from tablework.session import build_session
from tablework.sources.csv_files import normalize_column_names, read_untyped_csv
from tablework.sources.file_stores import FileStore, open_store
from tablework.sources.keyed_table import KeyedTable
from tablework.sources.versions import get_latest_version, publish_parquet
from tablework.streaming.topics import Topic, open_topic

Reader = Callable[[SparkSession, str], Any]


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    """CSV if the path ends that way, else the keyed or published table there, else plain Parquet."""
    if path.endswith(".csv"):
        return normalize_column_names(read_untyped_csv(spark, path))
    keyed_table = KeyedTable.find(spark, path)
    return (
        keyed_table.read()
        if keyed_table
        else spark.read.parquet(get_latest_version(spark, path) or path)
    )


def _filter_table(table: DataFrame, where: str = "true") -> DataFrame:
    """Show the rows of a table, such as a serving table, that meet an SQL condition."""
    return table.filter(where)


def _read_topic_stream(spark: SparkSession, address: str) -> DataFrame:
    return open_topic(address).subscribe(spark)


def _parquet_stream_reader(schema: str) -> Reader:
    return lambda spark, path: spark.readStream.schema(schema).parquet(path)


_READERS: dict[type, Reader] = {
    DataFrame: _read_table,
    FileStore: open_store,
    Topic: lambda _, address: open_topic(address),
    CalorieData: lambda spark, path: CalorieData.fit(_read_table(spark, path)),
    bytes: lambda _, hex_string: bytes.fromhex(hex_string),
}


def _option_kwargs(default: Any) -> dict[str, Any]:
    kwargs = {"help": "default: %(default)s"}
    if isinstance(default, bool):
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return kwargs | {"type": type(default[0]) if default else str, "nargs": "+"}
    return kwargs | {"type": type(default)}


class Job:
    """Expose a library function as a subcommand. Required parameters become positional arguments, the rest options.

    ``readers`` maps parameter names to functions that load the argument, overriding any default reader for its type.
    """

    def __init__(self, function: Callable, **readers: Reader):
        self._function = function
        self._readers = readers
        self._parameters = inspect.signature(function).parameters.values()

    def add_parser(self, subparsers: argparse.Action, name: str) -> None:
        description = inspect.getdoc(self._function).replace("``", "")
        parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in self._parameters:
            if parameter.default is not parameter.empty:
                option = f"--{parameter.name.replace('_', '-')}"
                parser.add_argument(
                    option,
                    default=parameter.default,
                    **_option_kwargs(parameter.default),
                )
            elif parameter.annotation is not SparkSession:
                parser.add_argument(
                    parameter.name, type=int if parameter.annotation is int else str
                )
        parser.add_argument(
            "--result",
            metavar="PATH",
            help="publish the job's result here instead of showing it",
        )

    def run(self, spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
        call_args = []
        for parameter in self._parameters:
            raw_value = (
                spark
                if parameter.annotation is SparkSession
                else getattr(args, parameter.name)
            )
            reader = self._readers.get(parameter.name) or _READERS.get(
                parameter.annotation
            )
            call_args.append(reader(spark, raw_value) if reader else raw_value)
        result = self._function(*call_args)
        return result.summary if isinstance(result, calories.TrainingResult) else result


JOBS = {
    "weather-ingest": Job(ingest.ingest_archive),
    "weather-export": Job(ingest.export_hourly),
    "weather-trends": Job(trends.refresh_trend_tables),
    "weather-follow-trends": Job(
        trend_stream.run_monthly_trends_stream,
        extracts=trend_stream.read_extract_stream,
    ),
    "weather-publish": Job(
        live.publish_readings, extracts=trend_stream.read_extract_stream
    ),
    "weather-store": Job(live.store_readings, messages=_read_topic_stream),
    "weather-score": Job(live.store_and_score_readings, messages=_read_topic_stream),
    "weather-system": Job(system.run_weather_pipeline, messages=_read_topic_stream),
    "weather-panels": Job(dashboard.compute_panel_metrics),
    "weather-recent": Job(dashboard.get_recent_readings),
    "rain-train-amount": Job(rain_models.train_amount_model),
    "rain-train-occurrence": Job(rain_models.train_occurrence_model),
    "crops-merge": Job(merge.merge_export_files),
    "crops-map": Job(countries.country_year_totals),
    "crops-ranking": Job(totals.item_ranking),
    "crops-group-totals": Job(totals.group_year_totals),
    "ledger-validate": Job(validation.validate_submissions),
    "ledger-register": Job(users.register_users),
    "ledger-apply": Job(changes.merge_requests),
    "ledger-follow": Job(
        request_stream.process_request_stream,
        requests=_parquet_stream_reader(changes.REQUEST_SCHEMA),
    ),
    "ledger-top-categories": Job(get_top_categories),
    "ledger-statements": Job(delivery.build_user_statements),
    "ledger-deadlocks": Job(waits.detect_deadlocks),
    "journal-ingest": Job(entries.ingest_requests),
    "journal-list": Job(views.publish_entry_listing),
    "journal-details": Job(views.get_entry_details),
    "index-build": Job(inverted_index.build_index),
    "index-follow": Job(
        inverted_index.stream_document_postings,
        documents=_parquet_stream_reader(inverted_index.DOCUMENT_SCHEMA),
        stop_list=lambda spark, path: spark.read.text(path),
    ),
    "nonce-search": Job(search_nonces),
    "series-features": Job(compute_series_features),
    "find-deadlocks": Job(find_deadlocks),
    "matrix-generate": Job(matrices.generate_pair),
    "matrix-multiply": Job(matrices.multiply_files),
    "matrix-multiply-cells": Job(matrices.multiply_cells),
    "xray-resize": Job(conversion.resize_images),
    "xray-store": Job(pixel_store.build_pixel_store),
    "xray-manifest": Job(manifest.build_manifest),
    "xray-evaluate": Job(delivery.build_evaluation_report),
    "xray-classify": Job(delivery.build_classification_report),
    "xray-augment": Job(training.build_epoch_input),
    "xray-train": Job(training.train_network),
    "xray-evolve": Job(evolution.run_evolutionary_search),
    "xray-infer": Job(training.run_inference),
    "gym-statistics": Job(reports.publish_statistics),
    "gym-preprocess": Job(members.preprocess),
    "calories-linear": Job(calories.train_linear),
    "calories-knn": Job(calories.train_knn),
    "calories-boosting": Job(calories.train_boosting),
    "calories-compare": Job(calories.compare_models),
    "calories-residuals": Job(calories.diagnose_residuals),
    "calories-score": Job(calories.score_members),
    "experience-ordinal": Job(levels.predict_by_proportional_odds),
    "experience-logits": Job(levels.predict_by_binary_logits),
    "experience-logit-metrics": Job(levels.evaluate_binary_logits),
    "experience-logit-explain": Job(levels.explain_binary_logits),
    "experience-explain": Job(levels.explain_test_members),
    "experience-bounds": Job(tuning.search_outer_bounds),
    "experience-penalty": Job(tuning.search_penalty),
    "experience-forest": Job(importance.rank_by_forest),
    "experience-information": Job(importance.rank_by_mutual_information),
    "housing-tree": Job(prices.predict_by_tree),
    "housing-boosting": Job(prices.predict_by_boosting),
    "housing-knn": Job(prices.predict_by_neighbours),
    "housing-sites": Job(sites.assign_nearest_site),
    "retail-import": Job(order_lines.import_workbooks),
    "retail-segments": Job(customers.segment_customers),
    "reports-export": Job(delivery.export_reports),
    "csv-profile": Job(reports.profile_csv),
    "table-show": Job(_filter_table),
    "table-statistics": Job(analyses.describe_table),
    "table-correlations": Job(analyses.correlate_table),
    "table-histograms": Job(analyses.bin_table),
    "table-projection": Job(analyses.project_table),
    "table-segments": Job(analyses.segment_table),
}


def build_parser(jobs: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job.add_parser(subparsers, name)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "tablework",
) -> None:
    """Parse the arguments and run the selected job, creating a SparkSession if none is provided."""
    parser = build_parser(jobs, program)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tablework").setLevel(logging.INFO)
    try:
        result = jobs[args.job].run(
            spark or build_session(f"{program} {args.job}"), args
        )
    except FileNotFoundError as error:
        parser.exit(1, f"{error}\n")
    if result is not None and args.result:
        publish_parquet(result, args.result)
    elif result is not None:
        result.show()
