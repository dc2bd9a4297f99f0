"""The command line: count, stop, publish, backfill, top, and run any plan over recorded tables."""

from __future__ import annotations

import argparse
import dataclasses
import logging
import os
import pkgutil
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from actiontally.catalog import PLANS, summary
from actiontally.functions.keys import DEFAULT_KIND, DEFAULT_NAMESPACE, EntityScope
from actiontally.jobs.loading import backfill
from actiontally.jobs.publisher import publish, publish_to_kafka
from actiontally.session import build_session
from actiontally.settings import SIZING_FIELDS, CounterSettings
from actiontally.sinks.entities import EntityStore
from actiontally.sinks.quarantine import Quarantine
from actiontally.sources.synthetic import (
    DEFAULT_MESSAGES,
    DEFAULT_USERS,
    generate_synthetic_events,
)
from actiontally.sources.topics import encode_folder_name, stream_kafka, stream_topic
from actiontally.streaming.counter import MessageCounter, get_counter_folder
from actiontally.streaming.service import request_stop, serve
from actiontally.streaming.subscription import Subscription
from actiontally.workspace import (
    LOCAL_FOLDER_SETTING,
    make_unique_path,
    get_shared_root,
)

log = logging.getLogger(__name__)

# Shared directory for commands on a single machine when ``spark.checkpoint.dir`` is not set.
LOCAL_FOLDER = "actiontally-data"

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("actiontally").setLevel(logging.INFO)
    spark = build_session(
        "actiontally", conf={LOCAL_FOLDER_SETTING: os.path.abspath(LOCAL_FOLDER)}
    )
    arguments.command(spark, arguments)


def build_counter_settings(arguments: argparse.Namespace) -> CounterSettings:
    """Build ``CounterSettings`` from the matching command-line arguments."""
    names = {field.name for field in dataclasses.fields(CounterSettings)}
    return CounterSettings(
        **{name: vars(arguments)[name] for name in names & set(vars(arguments))}
    )


def _count(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Count a topic's messages and keep each user's total in the entity store."""
    settings = build_counter_settings(arguments)
    store = _open_store(spark, arguments)
    counter = MessageCounter(spark, settings, store)
    if arguments.seed_from_store:
        counter.seed(store.properties(settings.scope, "num_actions BIGINT"))
    if arguments.salvage:
        log.info("%d quarantined messages salvaged", counter.salvage())

    serve_kwargs = {}
    if arguments.client:
        client_factory = pkgutil.resolve_name(arguments.client)
        subscription = Subscription(
            spark, settings, client_factory, f"{counter.folder}/spool"
        )
        stream = subscription.spool.stream(max_bytes=settings.max_batch_bytes)
        serve_kwargs = {"receive": subscription.receive}
        while arguments.once and subscription.receive():
            log.info("the queue may hold more; pulling again")
    elif arguments.kafka:
        stream = stream_kafka(spark, settings, arguments.kafka)
    else:
        stream = stream_topic(spark, _resolve_queue_dir(spark, arguments), settings)

    if arguments.once:
        counter.drain(stream)
    else:
        serve(counter, stream, _register_stop_signals(), **serve_kwargs)


def _stop(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ask a running counter to finish its batch and stop."""
    request_stop(spark, get_counter_folder(spark, build_counter_settings(arguments)))


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish random actions to a topic, to put load on its counter."""
    events = generate_synthetic_events(
        spark, arguments.messages, arguments.users, arguments.seed
    )
    if arguments.kafka:
        publish_to_kafka(events, arguments.kafka, arguments.topic)
    else:
        publish(
            events,
            _resolve_queue_dir(spark, arguments),
            arguments.project,
            arguments.topic,
        )
    log.info("%d messages published to %s", arguments.messages, arguments.topic)


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Replace stored totals by those of a folder of archived message files."""
    quarantine = Quarantine(spark, make_unique_path(spark, "backfill-quarantine"))
    store = _open_store(spark, arguments)
    backfill(
        spark, arguments.archive, store, _build_scope(arguments), quarantine, "backfill"
    )
    log.info("invalid lines are in %s", quarantine.path)


def _top(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the users with the largest stored totals."""
    totals = _open_store(spark, arguments).properties(
        _build_scope(arguments), "num_actions BIGINT"
    )
    totals.orderBy(totals.num_actions.desc(), "user_id").show(arguments.users)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job or report over a folder of recorded tables."""
    result = PLANS[arguments.plan](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _build_scope(arguments: argparse.Namespace) -> EntityScope:
    return EntityScope(arguments.project, arguments.namespace, arguments.kind)


def _open_store(spark: SparkSession, arguments: argparse.Namespace) -> EntityStore:
    """Open the entity store. Stores are single-writer, so the default is one per scope."""
    name = encode_folder_name(*dataclasses.astuple(_build_scope(arguments)))
    return EntityStore(
        spark, arguments.store or f"{get_shared_root(spark)}/stores/{name}"
    )


def _resolve_queue_dir(spark: SparkSession, arguments: argparse.Namespace) -> str:
    return arguments.queue_dir or f"{get_shared_root(spark)}/queue"


def _register_stop_signals() -> threading.Event:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _add_int_options(parser: argparse.ArgumentParser, defaults: dict[str, int]) -> None:
    for option, default in defaults.items():
        parser.add_argument(
            option, type=_positive_int, default=default, help="default: %(default)s"
        )


def _add_queue_options(
    parser: argparse.ArgumentParser, with_client: bool = False
) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument("--queue-dir", help="folder that holds the topics")
    group.add_argument("--kafka", metavar="SERVERS", help="the topic is in Kafka")
    if with_client:
        group.add_argument(
            "--client", metavar="MODULE:NAME", help="pull through this queue client"
        )


def build_parser() -> argparse.ArgumentParser:
    """All commands. Folders that aren't given lie below ``spark.checkpoint.dir``."""
    project, topic, scope, checkpoint, store = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    project.add_argument(
        "--project", required=True, help="owner of the topic and the entities"
    )
    topic.add_argument("--topic", required=True)
    scope.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="default: %(default)s"
    )
    scope.add_argument("--kind", default=DEFAULT_KIND, help="default: %(default)s")
    checkpoint.add_argument(
        "--checkpoint-path", help="folder for totals and read position"
    )
    store.add_argument("--store", help="folder of the entity store")

    parser = argparse.ArgumentParser(prog="actiontally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        return subparser

    subparser = add_command("count", _count, project, topic, scope, checkpoint, store)
    _add_queue_options(subparser, with_client=True)
    sizes = {
        f"--{name.replace('_', '-')}": getattr(CounterSettings, name)
        for name in SIZING_FIELDS
    }
    _add_int_options(subparser, sizes)
    seed_help = (
        "with a new checkpoint, add all that the topic holds to the stored totals"
    )
    subparser.add_argument("--seed-from-store", action="store_true", help=seed_help)
    salvage_help = "first hand back the quarantined messages whose user is still plain"
    subparser.add_argument("--salvage", action="store_true", help=salvage_help)
    subparser.add_argument(
        "--once", action="store_true", help="count what is waiting, then end"
    )

    add_command("stop", _stop, project, topic, scope, checkpoint)

    subparser = add_command("publish", _publish, project, topic)
    _add_queue_options(subparser)
    _add_int_options(
        subparser, {"--messages": DEFAULT_MESSAGES, "--users": DEFAULT_USERS}
    )
    subparser.add_argument(
        "--seed", type=int, help="makes the users and types repeatable"
    )

    subparser = add_command("backfill", _backfill, project, scope, store)
    subparser.add_argument(
        "--archive", required=True, help="folder of files of JSON lines"
    )

    subparser = add_command("top", _top, project, scope, store)
    _add_int_options(subparser, {"--users": 10})

    subparser = add_command("run", _run)
    subparser.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="one of those listed below"
    )
    subparser.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet"
    )
    subparser.add_argument(
        "--output", help="new folder for the result; else some rows are shown"
    )
    subparser.epilog = "\n".join(
        f"{name}\n    {summary(plan)}" for name, plan in PLANS.items()
    )
    return parser
