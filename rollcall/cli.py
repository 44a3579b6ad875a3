"""Command-line interface: ``python -m rollcall COMMAND --help``.

Each command's options come from its job function's signature, and its help from the docstring.
``Topic``, ``Store`` and ``Run`` parameters each expand to a group of options.
"""

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from rollcall import layouts
from rollcall.commands import COMMANDS
from rollcall.layouts import Layout
from rollcall.session import build_session
from rollcall.sources.datasets import read_table
from rollcall.sources.files import FORMAT_OPTIONS, write_files
from rollcall.sources.folders import Folder
from rollcall.sources.stores import DocumentStore, FolderStore, Store
from rollcall.sources.topics import FolderTopic, KafkaTopic, Topic
from rollcall.streaming.runner import Run, await_termination

_FILE_FORMATS = list(FORMAT_OPTIONS)
_MONGODB_PREFIX = "mongodb:"
# Maps a job's DataFrame parameter name to its table layout.
INPUTS = {
    "messages": layouts.MESSAGES,
    "responses": layouts.RESPONSES,
    "users": layouts.STORED_USERS,
    "counts": layouts.STORED_COUNTS,
    "commits": layouts.COMMITS,
    "requests": layouts.REQUESTS,
    "producers": layouts.PRODUCERS,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    job = COMMANDS[options.command]
    spark = build_session(options.command)
    parameters = _get_job_parameters(job)
    result = job(
        *(
            _resolve_argument(parameter, options, spark)
            for parameter in parameters.values()
        )
    )
    if "run" in parameters:
        await_termination(result)
    elif not isinstance(result, DataFrame):
        print(*result or (), sep="\n")
    elif options.output:
        write_files(result, Folder(spark, options.output), options.output_format)
    else:
        result.show(options.show, truncate=60)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "rollcall", description="Jobs for a stream of user sign-ups."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("`", "")
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job).values():
            if parameter.annotation is not SparkSession:
                _add_options(subparser, parameter)
        if signature.parameters.keys() & INPUTS.keys():
            _add_format_option(subparser, "--input-format")
        if signature.parameters.keys() & {"store", *INPUTS}:
            _add_key_value_option(
                subparser, "--field", "a column's name, and the name it is stored under"
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument("--output", help="a new folder for the result")
            _add_format_option(subparser, "--output-format")
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
    return parser


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding ``*args``, which is only for Python callers."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param
        for param in parameters
        if param.kind is not param.VAR_POSITIONAL
    }


def _add_options(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    add = parser.add_argument
    if annotation is Topic:
        add("--topic", required=True, help="a folder, or Kafka's bootstrap servers")
        _add_format_option(parser, "--topic-format", "kafka")
        add("--topic-name", default=layouts.TOPIC_NAME, help="default: %(default)s")
        add(
            "--topic-partitions", type=int, default=0, help="for resuming a Kafka topic"
        )
        add(
            "--batch-files",
            type=int,
            help="the most files that a batch reads from a folder",
        )
        _add_key_value_option(
            parser, "--topic-option", "an option for the Kafka connector"
        )
    elif annotation is Store:
        add(
            "--store",
            required=True,
            help="a folder for the tables, or a connection URI",
        )
        _add_format_option(parser, "--store-format", "mongodb")
        _add_key_value_option(
            parser, "--store-option", "an option for the MongoDB connector"
        )
        _add_key_value_option(
            parser, "--table", "a table's default name, and the name to use instead"
        )
    elif annotation is Run:
        add(
            "--checkpoint",
            required=True,
            help="the folder from which a restart resumes",
        )
        add("--trigger", help="the time between batches, such as '30 seconds'")
        add(
            "--until-idle",
            action="store_true",
            help="work off what has arrived, then end",
        )
        add("--state-partitions", type=int, help="fixed at the first start")
    elif annotation is DataFrame:
        add(
            flag,
            required=True,
            metavar="TABLE",
            help=f"a path, or {_MONGODB_PREFIX}DATABASE.NAME",
        )
    elif annotation is Folder:
        add(flag, required=True, metavar="PATH")
    elif annotation is bool:
        add(flag, action="store_true")
    elif parameter.default is parameter.empty:
        add(flag, type=annotation, required=True)
    else:
        nargs = "+" if get_origin(annotation) is Sequence else None
        convert = (*get_args(annotation), annotation)[0]
        add(
            flag,
            type=convert,
            nargs=nargs,
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_format_option(parser: ArgumentParser, flag: str, *connectors: str) -> None:
    choices = [*_FILE_FORMATS, *connectors]
    parser.add_argument(
        flag, choices=choices, default="parquet", help="default: %(default)s"
    )


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    def parse_pair(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError("expected KEY=VALUE")
        return key, value

    parser.add_argument(
        flag,
        type=parse_pair,
        action="append",
        default=[],
        metavar="K=V",
        help=help_text,
    )


def _resolve_argument(
    parameter: inspect.Parameter, options: Namespace, spark: SparkSession
) -> Any:
    annotation = parameter.annotation
    if annotation is SparkSession:
        return spark
    if annotation is Topic:
        return _build_topic(options, spark)
    if annotation is Store:
        return _build_store(options, spark)
    if annotation is Run:
        checkpoint = Folder(spark, options.checkpoint)
        return Run(
            checkpoint, options.trigger, options.until_idle, options.state_partitions
        )
    value = getattr(options, parameter.name)
    if annotation is DataFrame:
        return _read_input(value, INPUTS[parameter.name], options, spark)
    return Folder(spark, value) if annotation is Folder else value


def _read_input(
    table: str, layout: Layout, options: Namespace, spark: SparkSession
) -> DataFrame:
    """A collection is read through the session's ``spark.mongodb.read.connection.uri``."""
    field_mapping = dict(options.field)
    if table.startswith(_MONGODB_PREFIX):
        table_mapping = {layout.name: table.removeprefix(_MONGODB_PREFIX)}
        return (
            DocumentStore(spark, names=table_mapping, fields=field_mapping)
            .table(layout)
            .read()
        )
    df = read_table(
        Folder(spark, table), layout.renamed(field_mapping), options.input_format
    )
    return df.withColumnsRenamed(
        {stored_name: name for name, stored_name in field_mapping.items()}
    )


def _build_topic(options: Namespace, spark: SparkSession) -> Topic:
    if options.topic_format == "kafka":
        kafka_options = dict(options.topic_option)
        num_partitions = options.topic_partitions
        return KafkaTopic(
            spark, options.topic, options.topic_name, kafka_options, num_partitions
        )
    folder = Folder(spark, options.topic)
    return FolderTopic(
        folder, options.topic_format, options.topic_name, options.batch_files
    )


def _build_store(options: Namespace, spark: SparkSession) -> Store:
    table_mapping = dict(options.table)
    field_mapping = dict(options.field)
    if options.store_format == "mongodb":
        mongodb_options = {"connection.uri": options.store} | dict(options.store_option)
        return DocumentStore(spark, mongodb_options, table_mapping, field_mapping)
    return FolderStore(
        Folder(spark, options.store), options.store_format, table_mapping, field_mapping
    )
