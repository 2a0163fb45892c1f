"""Run Kerbline's streaming jobs and queries from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import timedelta
from enum import Enum
from importlib import import_module
from pkgutil import resolve_name
from types import NoneType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from kerbline.ingest import jobs as ingest
from kerbline.monitoring import (
    congestion,
    dashboard,
    positions,
    repeat_tickets,
    silence,
)
from kerbline.operators.inference import ModelLoader
from kerbline.radar import jobs as radar
from kerbline.radar.low_latency import run_low_latency_radar
from kerbline.sensors import late_data, totals
from kerbline.session import build_session
from kerbline.sinks.console import DEFAULT_CONSOLE_ROWS, print_rows
from kerbline.sources.dataset import SCHEMAS
from kerbline.vision.glyphs import build_glyph_model_loader
from kerbline.warehouse import topic_loader, versions

# CLI options are derived from each job's signature; dataclasses expand to one option per field.
STREAMING_JOBS = {
    "speed-radar": radar.run_speed_radar,
    "low-latency-radar": run_low_latency_radar,
    "notify-fines": radar.run_fine_notifications,
    "radar-to-warehouse": radar.run_radar_to_warehouse,
    "decode-telemetry": radar.run_decode_telemetry,
    "quarantine": radar.run_quarantine,
    "vehicle-passes": radar.run_vehicle_passes,
    "route-outcomes": radar.run_outcome_routing,
    "match-photos": radar.run_photo_matching,
    "stream-to-table": ingest.run_stream_to_table,
    "relay": ingest.run_relay,
    "load-verdicts": topic_loader.run_verdict_loader,
    "verdict-versions": versions.run_version_tracking,
    "temperature-totals": totals.run_temperature_totals,
    "closing-totals": late_data.run_closing_totals,
    "road-conditions": totals.run_road_conditions,
    "dashboard": dashboard.run_dashboard,
    "positions": positions.run_position_tracking,
    "silence-alerts": silence.run_silence_alerts,
    "repeat-ticket-alerts": repeat_tickets.run_repeat_ticket_alerts,
    "congestion": congestion.run_congestion_watch,
}

QUERY_PACKAGES = (
    "basics",
    "ingest",
    "learning",
    "monitoring",
    "network",
    "plates",
    "quality",
    "radar",
    "reports",
    "sections",
    "sensors",
    "text",
    "vision",
    "warehouse",
)

_GLYPH_MODEL_PREFIX = "glyphs="


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{_get_doc_summary(query)}")
    elif spark is not None:
        _run_command(args, spark)
    else:
        with build_session(master=args.master, memory=args.memory) as session:
            _run_command(args, session)


def _run_command(args: argparse.Namespace, spark: SparkSession) -> None:
    if args.command == "query":
        result = args.query(spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            print_rows(result, _get_doc_summary(args.query), args.console_rows)
    else:
        run_job = STREAMING_JOBS[args.command]
        run_job(spark, **_build_call_kwargs(run_job, args, spark)).wait()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    modules = [f"kerbline.{package}.queries" for package in QUERY_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    query = resolve_name(name) if ":" in name else discover_queries().get(name)
    if query is None:
        raise argparse.ArgumentTypeError(f"there is no query named {name}")
    return query


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument("--memory", help="heap size for a local master, such as 8g")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query over a data folder."
    )
    query_parser.add_argument("query", type=_query, metavar="NAME|MODULE:FUNCTION")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new folder for the result; otherwise it is shown"
    )
    query_parser.add_argument(
        "--console-rows",
        default=DEFAULT_CONSOLE_ROWS,
        help="or none, for all",
        **_get_argparse_kwargs(int | None),
    )
    for name, run_job in STREAMING_JOBS.items():
        _add_options(
            subparsers.add_parser(
                name, help=_get_doc_summary(run_job), description=run_job.__doc__
            ),
            run_job,
        )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return (function.__doc__ or function.__name__).splitlines()[0].replace("``", "")


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(target).parameters.values() if p.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        if parameter.default is parameter.empty:
            option_kwargs = {"required": NoneType not in get_args(parameter.annotation)}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, **option_kwargs, **_get_argparse_kwargs(parameter.annotation)
        )


def _get_argparse_kwargs(annotation) -> dict:
    if annotation == ModelLoader:
        return {"metavar": f"{_GLYPH_MODEL_PREFIX}PATH|MODULE:LOADER"}
    (arg_type,) = set(get_args(annotation) or [annotation]) - {NoneType}
    if arg_type is bool:
        return {"action": "store_true"}
    if issubclass(arg_type, Enum):
        return {
            "type": arg_type,
            "metavar": "|".join(member.value for member in arg_type),
        }

    def parse_value(text: str):
        if text == "none" and NoneType in get_args(annotation):
            return None
        return (
            timedelta(seconds=float(text)) if arg_type is timedelta else arg_type(text)
        )

    return (
        {"type": parse_value, "metavar": "SECONDS"}
        if arg_type is timedelta
        else {"type": parse_value}
    )


def _build_call_kwargs(
    target: Callable, args: argparse.Namespace, spark: SparkSession
) -> dict:
    def resolve_value(parameter: inspect.Parameter):
        arg_type = parameter.annotation
        if is_dataclass(arg_type):
            return arg_type(**_build_call_kwargs(arg_type, args, spark))
        arg_value = getattr(args, parameter.name)
        return (
            _resolve_model_loader(arg_value, spark)
            if arg_type == ModelLoader
            else arg_value
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(target)
    }


def _resolve_model_loader(name: str, spark: SparkSession) -> ModelLoader:
    if not name.startswith(_GLYPH_MODEL_PREFIX):
        return resolve_name(name)
    glyphs = spark.read.schema(SCHEMAS["glyph_model"]).parquet(
        name.removeprefix(_GLYPH_MODEL_PREFIX)
    )
    return build_glyph_model_loader(glyphs)
