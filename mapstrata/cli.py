"""Load, follow and export map layers. The configuration is a JSON file, given by --config or MAPSTRATA_CONFIG."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mapstrata import models, plans, streaming
from mapstrata.config import Config, ConfigError
from mapstrata.plans.deliveries import import_deliveries
from mapstrata.plans.runs import (
    FILE_IMPORTERS,
    OTHER_IMPORTERS,
    file_import_run,
    register_import_run,
    run_importers,
)
from mapstrata.session import build_session
from mapstrata.sinks.exports import export_geojson, export_linked_data
from mapstrata.sinks.layers import read_layer, read_spec
from mapstrata.sinks.store import Store
from mapstrata.sources.tables import InputError
from mapstrata.specs import LayerSpec
from mapstrata.streaming.feeds import FeedJob
from mapstrata.streaming.live import build_live_layer_jobs

Job = Callable[..., DataFrame]

# Parsers for command-line job parameters, keyed by type annotation.
_PARAM_PARSERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


def _iter_public_members() -> Iterator[tuple[str, object]]:
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module_info.name
                ):
                    yield name, member


def discover_jobs() -> dict[str, Job]:
    """Return the public functions whose first two parameters are `spark` and `source`, keyed by name."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


def discover_feed_jobs() -> dict[str, type[FeedJob]]:
    """Return the concrete streaming job classes, keyed by target layer or table name."""
    classes = [
        member for _, member in _iter_public_members() if inspect.isclass(member)
    ]
    return {
        job.name: job
        for job in classes
        if issubclass(job, FeedJob) and not inspect.isabstract(job)
    }


def _parse_job_params(job: Callable, overrides: Sequence[str]) -> dict[str, object]:
    """Parse strings like `radius_m=200` into typed keyword arguments for a job."""
    declared_params = inspect.signature(job).parameters.values()
    parsers = {
        param.name: _PARAM_PARSERS[param.annotation]
        for param in declared_params
        if param.annotation in _PARAM_PARSERS
    }
    kwargs = {}
    for name, _, raw_value in (override.partition("=") for override in overrides):
        if name not in parsers:
            raise ConfigError(
                f"{job.__name__} has no parameter {name}; it takes only {', '.join(parsers) or 'inputs'}"
            )
        try:
            kwargs[name] = parsers[name](raw_value)
        except ValueError as error:
            raise ConfigError(f"The value of {name} can't be read: {error}") from error
    return kwargs


def _run_job(
    job: Job, spark: SparkSession, config: Config, **options: object
) -> DataFrame:
    settings = {
        "store": config.store,
        "base_uri": config.base_uri,
        "endpoint_code": config.endpoint_code,
    }
    config_kwargs = {
        name: value
        for name, value in settings.items()
        if name in inspect.signature(job).parameters
    }
    return job(spark, config.inputs(spark), **config_kwargs, **options)


def _import_register(
    spark: SparkSession, config: Config, _: argparse.Namespace
) -> None:
    _run_job(register_import_run, spark, config).show(truncate=False)


def _import_files(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    _run_job(file_import_run, spark, config, only=arguments.only).show(truncate=False)


def _import(
    group: str, spark: SparkSession, config: Config, _: argparse.Namespace
) -> None:
    add_vocabulary = partial(
        LayerSpec.with_vocabulary,
        base_uri=config.base_uri,
        endpoint_code=config.endpoint_code,
    )
    run_importers(
        group,
        OTHER_IMPORTERS[group],
        config.inputs(spark),
        Store(spark, config.store),
        add_vocabulary,
    )


def _import_deliveries(
    spark: SparkSession, config: Config, _: argparse.Namespace
) -> None:
    if not config.deliveries:
        raise ConfigError("The configuration lists no deliveries")
    import_deliveries(spark, config.deliveries, config.store).groupBy(
        "layer", "delivery", "srid"
    ).count().show()


def _run(spark: SparkSession, config: Config, arguments: argparse.Namespace) -> None:
    table = Store(spark, config.store).table(f"results/{arguments.job}")
    job = discover_jobs()[arguments.job]
    version = table.replace(
        _run_job(job, spark, config, **_parse_job_params(job, arguments.set))
    )
    print(f"{version.n_written} rows in {table.folders()[0]}")


def _follow(spark: SparkSession, config: Config, arguments: argparse.Namespace) -> None:
    job_class = discover_feed_jobs()[arguments.target]
    job = job_class(
        spark,
        config.inputs(spark),
        config.store,
        **_parse_job_params(job_class, arguments.set),
    )
    job.start(arguments.every).awaitTermination()


def _follow_live(spark: SparkSession, config: Config, _: argparse.Namespace) -> None:
    if [
        job.start()
        for job in build_live_layer_jobs(
            config.inputs(spark), Store(spark, config.store)
        )
    ]:
        spark.streams.awaitAnyTermination()


def _export(spark: SparkSession, config: Config, arguments: argparse.Namespace) -> None:
    store = Store(spark, config.store)
    if arguments.format == "geojson":
        export = export_geojson(store, arguments.layer, arguments.batch_size)
    else:
        spec = read_spec(store, arguments.layer)
        spec = (
            spec
            if spec.context
            else spec.with_vocabulary(config.base_uri, config.endpoint_code)
        )
        export = export_linked_data(store, spec, read_layer(store, arguments.layer))
    print(export.folders()[0])


def _list_unused(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> None:
    store = Store(spark, config.store)
    for name in store.table_names():
        for folder in store.table(name).unused_folders(arguments.keep):
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mapstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="list all jobs").set_defaults(action=None)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--config", help="the configuration file")
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "import-register",
        _import_register,
        "reload the seven layers of the address register",
    )
    files_parser = add_command(
        "import-files", _import_files, "reload the layers that come from files"
    )
    files_parser.add_argument(
        "--only",
        action="append",
        choices=FILE_IMPORTERS,
        help="a layer to load; may be repeated",
    )
    add_command("import-roads", partial(_import, "roads"), "reload the road layer")
    add_command(
        "import-odata",
        partial(_import, "odata"),
        "reload the parking areas and ticket machines from their feeds",
    )
    add_command(
        "import-deliveries",
        _import_deliveries,
        "reload layers from deliveries in their own coordinate systems",
    )
    add_command(
        "follow-live",
        _follow_live,
        "keep every live layer current at its declared rate, until stopped",
    )
    run_parser = add_command("run", _run, "run one job and store its result")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    follow_parser = add_command(
        "follow", _follow, "keep a layer or table current from its feed, until stopped"
    )
    follow_parser.add_argument("target", choices=discover_feed_jobs())
    follow_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="the time between refreshes"
    )
    for job_parser in (run_parser, follow_parser):
        job_parser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter",
        )
    export_parser = add_command("export", _export, "export a stored layer")
    export_parser.add_argument("layer")
    export_parser.add_argument(
        "--format", choices=("geojson", "jsonld"), default="geojson"
    )
    export_parser.add_argument(
        "--batch-size",
        type=int,
        default=100,
        help="the most features per FeatureCollection",
    )
    unused_parser = add_command(
        "unused",
        _list_unused,
        "list the folders of earlier versions, which a retention job may clear",
    )
    unused_parser.add_argument(
        "--keep",
        type=int,
        default=2,
        help="the versions to leave for readers that are still busy",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 if the configuration or an input is missing or invalid."""
    arguments = _build_parser().parse_args(argv)
    if arguments.action is None:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in sorted(discover_jobs().items())
            )
        )
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mapstrata").setLevel(logging.INFO)
    try:
        config = Config.load(arguments.config)
        arguments.action(spark or build_session(), config, arguments)
    except (ConfigError, InputError, FileNotFoundError) as error:
        print(f"mapstrata: {error}", file=sys.stderr)
        return 2
    return 0
