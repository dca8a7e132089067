"""Command-line interface to list jobs, run a batch job, or start a streaming detector."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields

from burstwatch.limits import Limits
from burstwatch.plans import catalog
from burstwatch.session import session_builder
from burstwatch.sources import kafka
from burstwatch.sources.feeds import empty_dataframe
from burstwatch.sources.sinks import BatchLog, ConnectorSink, cassandra_sink
from burstwatch.sources.tables import HOST_STATES
from burstwatch.streaming.detectors import Outputs
from burstwatch.streaming.live import DETECTORS, live_detector


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("burstwatch").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for module in catalog.JOB_MODULES:
        print(f"\n{_get_doc_summary(module)}")
        for name, job in catalog.get_module_jobs(module).items():
            print(f"  {name:28}{_get_doc_summary(job)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = catalog.all_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(arguments).items() if name in parameters
    }
    if "limits" in parameters:
        job_kwargs["limits"] = _limits_from_args(arguments)
    result_df = job(
        session_builder(f"burstwatch {arguments.job}").getOrCreate(), **job_kwargs
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=60)


def _run_live(arguments: argparse.Namespace) -> None:
    spark = session_builder(f"burstwatch live {arguments.detector}").getOrCreate()
    limits = _limits_from_args(arguments)
    if arguments.sink_format:
        result_sink = ConnectorSink(arguments.sink_format, dict(arguments.sink_option))
    else:
        result_sink = cassandra_sink(dict(arguments.sink_option))
    job = live_detector(
        arguments.detector,
        kafka.subscribe(
            spark, arguments.brokers, arguments.topic, dict(arguments.kafka_option)
        ),
        Outputs(result_sink, BatchLog(spark, f"{arguments.output}/quarantine")),
        limits,
        f"{arguments.output}/{HOST_STATES.name}",
        empty_dataframe(spark, HOST_STATES.schema),
        arguments.by_arrival,
    )
    checkpoint = arguments.checkpoint or f"{arguments.output}/checkpoint"
    job.start(
        checkpoint, processingTime=f"{limits.batch_ms} milliseconds"
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="burstwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe the jobs").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a job on stored tables")
    run.set_defaults(command=_run_job)
    job_subparsers = run.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in catalog.all_jobs().items():
        _add_job_flags(
            job_subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    live = subparsers.add_parser(
        "live", help="run a detector on a Kafka topic until it is stopped"
    )
    live.set_defaults(command=_run_live)
    kv_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    live.add_argument("detector", choices=DETECTORS)
    live.add_argument("--brokers", required=True, help="host:port, separated by commas")
    live.add_argument(
        "--topic", default=kafka.DEFAULT_TOPIC, help="several: separated by commas"
    )
    live.add_argument("--kafka-option", **kv_kwargs)
    live.add_argument(
        "--sink-format", help="connector for the results (default: Cassandra)"
    )
    live.add_argument("--sink-option", **kv_kwargs)
    live.add_argument(
        "--output", required=True, help="shared folder for quarantine and state"
    )
    live.add_argument("--checkpoint", help="default: OUTPUT/checkpoint")
    live.add_argument(
        "--by-arrival", action="store_true", help="batch by the broker's timestamps"
    )
    _add_limit_flags(live, Limits())
    return parser


def _add_job_flags(parser: argparse.ArgumentParser, job: catalog.Job) -> None:
    """Add a CLI flag for each keyword-only job parameter that has a simple default value."""
    parser.add_argument(
        "--data", dest="data_dir", required=True, help="folder of input tables"
    )
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    for name, default in (job.__kwdefaults__ or {}).items():
        if name == "limits":
            _add_limit_flags(parser, default)
        elif job.__annotations__[name] == "str | None":
            _add_flag(parser, name, default, metavar="FOLDER")
        elif isinstance(default, bool):
            _add_flag(parser, name, default, action=argparse.BooleanOptionalAction)
        elif isinstance(default, tuple):
            _add_flag(parser, name, default, type=type(default[0]), nargs="+")
        elif default is not None:
            _add_flag(parser, name, default, type=type(default))


def _add_limit_flags(parser: argparse.ArgumentParser, defaults: Limits) -> None:
    for name, default in asdict(defaults).items():
        _add_flag(parser, name, default, type=int)


def _add_flag(
    parser: argparse.ArgumentParser, name: str, default: object, **kwargs: object
) -> None:
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _limits_from_args(arguments: argparse.Namespace) -> Limits:
    return Limits(
        **{field.name: getattr(arguments, field.name) for field in fields(Limits)}
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
