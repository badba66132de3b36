"""Command-line interface for running a job or a named query, with input and output paths as arguments."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from questframe import plans
from questframe.jobs import (
    achievement_matrix,
    actor_archive,
    csv_exchange,
    csv_inference,
    csv_merge,
    lapse_scoring,
    platform_extract,
    player_overview,
    profile_enrichment,
    quarantine,
    raid_extract,
    raid_schema,
)
from questframe.session import build_session
from questframe.sources.tables import write_output
from questframe.streaming import events, prices, profiles

JOBS = (
    profile_enrichment.enrich_profiles,
    achievement_matrix.build_achievement_matrix,
    raid_extract.extract_raid_logs,
    raid_schema.discover_raid_tables,
    actor_archive.archive_raid_actors,
    platform_extract.extract_platform,
    player_overview.publish_player_overview,
    quarantine.quarantine_responses,
    csv_merge.concatenate_folder,
    csv_merge.merge_profile_chunks,
    csv_merge.stack_fight_files,
    csv_inference.stack_typed_folders,
    csv_exchange.export_csv_file,
    csv_exchange.load_csv_file,
    lapse_scoring.train_lapse_model,
    lapse_scoring.score_accounts,
    profiles.ingest_profiles,
    profiles.upsert_profiles,
    events.maintain_report_events,
    prices.maintain_monthly_prices,
)


def get_query_functions() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on the tables in ``data_dir``.

    If ``output`` is set, the result and any side outputs are written there as Parquet.
    """
    query = get_query_functions()[name]
    output_kwargs = (
        {"output": output} if "output" in inspect.signature(query).parameters else {}
    )
    result = query(spark, data_dir, **output_kwargs)
    return write_output(result, output, name) if output else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command is None:
        for name, query in sorted(get_query_functions().items()):
            print(f"{name:30}{_get_help_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("questframe").setLevel(logging.INFO)
    command(build_session(master), **options).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="questframe", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for function in (run_query, *JOBS):
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=_get_help_summary(function),
            description=function.__doc__,
        )
        subparser.set_defaults(command=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a function parameter as a CLI argument, which is required unless the parameter has a default."""
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.name == "name":
        parser.add_argument(
            "name", choices=sorted(get_query_functions()), metavar="name"
        )
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=arg_type,
            required=parameter.default is parameter.empty,
            default=parameter.default,
        )


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
