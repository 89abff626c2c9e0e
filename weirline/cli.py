"""Run a streaming job, or a batch query on a folder of tables."""

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from weirline.plans.accounts import queries as account_queries
from weirline.plans.clicks import jobs as clicks
from weirline.plans.clicks import queries as click_queries
from weirline.plans.feeds import jobs as feeds
from weirline.plans.feeds import queries as feed_queries
from weirline.plans.fraud import jobs as fraud
from weirline.plans.fraud import queries as fraud_queries
from weirline.plans.fraud.revisions import revised_alerts
from weirline.plans.fraud.rule import FraudRule
from weirline.plans.keywords import jobs as keywords
from weirline.plans.keywords import queries as keyword_queries
from weirline.plans.markers import jobs as markers
from weirline.plans.markers import queries as marker_queries
from weirline.plans.polls import jobs as polls
from weirline.plans.polls import queries as poll_queries
from weirline.plans.spend import jobs as spend
from weirline.plans.spend import queries as spend_queries
from weirline.plans.words import jobs as words
from weirline.plans.words import queries as word_queries
from weirline.plans.words.gate import validate_and_publish
from weirline.session import build_session
from weirline.sinks.http import HttpSink
from weirline.sources.catalog import register_catalog, snapshot_table
from weirline.sources.lines import ingest_text_job
from weirline.sources.tables import LINES_SCHEMA, SCHEMAS, read_feed
from weirline.streaming.job import (
    RESTART_DELAY,
    RESTARTS,
    SAVE_INTERVAL,
    JobFolders,
    StreamJob,
    run_with_restarts,
)
from weirline.streaming.ordered import read_output_stream
from weirline.streaming.reorder import reordering_job, sequencing_job
from weirline.streaming.wall_clock import wall_clock_job

_QUERY_MODULES = (
    spend_queries,
    fraud_queries,
    click_queries,
    word_queries,
    keyword_queries,
    marker_queries,
    poll_queries,
    feed_queries,
    account_queries,
)
QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def path(text: str) -> str:
    if not text.strip():
        raise ArgumentTypeError("a path must not be blank")
    return text


def seconds(text: str) -> timedelta:
    if not 0 <= float(text) < timedelta.max.total_seconds():
        raise ArgumentTypeError(f"{text} is not a length of time")
    return timedelta(seconds=float(text))


def option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


_DURATION_ARG = {"type": seconds, "metavar": "SECONDS"}
_OPTIONS_ARG = {"type": option, "nargs": "+", "metavar": "NAME=VALUE"}
_FOLDER_ARG = {"type": path, "required": True, "metavar": "FOLDER"}

# Job-specific parameters. Omitted parameters fall back to the job builder's defaults.
PARAMETERS = {
    "accounts": {**_FOLDER_ARG, "help": "the account table, as Parquet"},
    "count": {"type": int, "help": "places on the leaderboard"},
    "factor": {"type": int, "help": "what each value is multiplied by"},
    "forbidden": {
        "metavar": "WORD",
        "help": "the word that sends a line to the quarantine",
    },
    "gap": {**_DURATION_ARG, "help": "the quiet time that ends a burst"},
    "horizon": {**_DURATION_ARG, "help": "how long after an alert spending is flagged"},
    "initial": {
        "metavar": "KEYWORD",
        "help": "the keyword in force before the first update",
    },
    "large_above": {
        "type": float,
        "metavar": "AMOUNT",
        "help": "payments above this are large",
    },
    "lease": {**_DURATION_ARG, "help": "how long an attempt lasts without a marker"},
    "limit": {**_DURATION_ARG, "help": "how long a START stays pending"},
    "max_lag": {
        **_DURATION_ARG,
        "help": "with --within, how far an account may lag behind the feed",
    },
    "patience": {
        **_DURATION_ARG,
        "help": "how long a feed may deliver nothing before the other stops waiting for it",
    },
    "quiet": {
        **_DURATION_ARG,
        "help": "the least time between two notifications for an account",
    },
    "sink": {**_OPTIONS_ARG, "help": "the HTTP receiver's options, at least url"},
    "sink_options": {
        **_OPTIONS_ARG,
        "help": "the sink's options, such as connector=http url=...",
    },
    "small_below": {
        "type": float,
        "metavar": "AMOUNT",
        "help": "payments below this are tiny",
    },
    "source_options": {
        **_OPTIONS_ARG,
        "help": "the source's options, such as url=... type=GET",
    },
    "tolerance": {
        **_DURATION_ARG,
        "help": "how far time must pass a window's end before it closes",
    },
    "wait": {**_DURATION_ARG, "help": "how long a row is held for earlier ones"},
    "wall_clock": {
        "action": "store_true",
        "help": "go by the real time, so that windows close while the feed idles",
    },
    "width": {**_DURATION_ARG, "help": "the length of a window"},
    "within": {
        **_DURATION_ARG,
        "help": "alert only if the two payments are closer than this",
    },
}
_FRAUD_RULE_PARAMS = ("small_below", "large_above", "within")


class JobCommand(NamedTuple):
    """CLI definition of a streaming job.

    ``inputs`` maps argument names to feed names. ``build`` receives one stream per input, or the
    SparkSession if there are no inputs.
    """

    build: Callable[..., StreamJob]
    inputs: Mapping[str, str]
    parameters: Sequence[str] = ()
    until: str = "stopped"


_PAYMENTS = {"source": "card_payments"}
_SPENDING = {"source": "spend_transactions"}
_DELIVERY_INPUTS = {"source": "payment_deliveries"}
_CLICKS = {"source": "click_lines"}
_TEXT = {"source": "text_lines"}
_MARKERS = {"source": "marker_lines"}

JOBS = {
    "spend-report": JobCommand(
        spend.final_report, {}, ["source_options", "sink_options", "tolerance"]
    ),
    "spend-upserts": JobCommand(spend.updating_report, _SPENDING),
    "segment-spend": JobCommand(spend.segment_spend, _SPENDING, ["accounts"]),
    "account-totals": JobCommand(spend.account_totals, _SPENDING),
    "fraud-alerts": JobCommand(
        fraud.alerts, _PAYMENTS, [*_FRAUD_RULE_PARAMS, "sink", "max_lag"]
    ),
    "fraud-revisions": JobCommand(
        revised_alerts, _DELIVERY_INPUTS, [*_FRAUD_RULE_PARAMS, "sink"]
    ),
    "fraud-notifications": JobCommand(
        fraud.notifications, _PAYMENTS, [*_FRAUD_RULE_PARAMS, "sink", "quiet"]
    ),
    "spend-after-alerts": JobCommand(
        fraud.spend_after_alerts,
        {**_PAYMENTS, "transactions": "spend_transactions"},
        [*_FRAUD_RULE_PARAMS, "horizon", "patience"],
    ),
    "land-payments": JobCommand(fraud.landing, _PAYMENTS),
    "reorder": JobCommand(sequencing_job, _DELIVERY_INPUTS, ["wait"]),
    "click-metrics": JobCommand(clicks.metrics, _CLICKS, ["tolerance", "wall_clock"]),
    "click-bursts": JobCommand(
        clicks.bursts, _CLICKS, ["gap", "tolerance", "wall_clock"]
    ),
    "leaderboard": JobCommand(clicks.leaderboard, _CLICKS, ["count", "width"]),
    "active-users": JobCommand(clicks.active_users, _CLICKS, ["tolerance"]),
    "word-count": JobCommand(words.word_count, _TEXT, ["width", "tolerance"]),
    "wall-clock-word-count": JobCommand(words.wall_clock_word_count, _TEXT, ["width"]),
    "guarded-word-count": JobCommand(
        words.guarded_word_count, _TEXT, ["forbidden", "width", "tolerance"]
    ),
    "word-totals": JobCommand(words.word_totals, _TEXT),
    "keyword-watch": JobCommand(
        keywords.keyword_watch,
        {**_TEXT, "updates": "keyword_updates"},
        ["initial", "patience"],
    ),
    "durations": JobCommand(markers.durations, _MARKERS, ["limit"]),
    "timeouts": JobCommand(markers.timeouts, _MARKERS, ["limit"]),
    "attempts": JobCommand(markers.attempts, _MARKERS, ["lease"]),
    "running-total": JobCommand(
        feeds.running_total, {"source": "number_feed"}, ["factor"], until="end"
    ),
    "poll": JobCommand(polls.landing, {}, ["source_options"]),
    "poll-changes": JobCommand(polls.changes, {"source": "spend_polls"}),
}

# Feeds that also accept plain text input, mapped to the column that holds each line.
_LINE_COLUMNS = {
    **{feed: "value" for feed in SCHEMAS if SCHEMAS[feed] == LINES_SCHEMA},
    "keyword_updates": "keyword",
}


def _open_feed(
    spark: SparkSession,
    folder: str,
    feed: str,
    stage: JobFolders,
    text: bool,
    reorder_delay: timedelta | None,
) -> tuple[DataFrame, list[StreamJob]]:
    """Return a feed's streaming DataFrame and any upstream ingestion or reordering job it needs."""
    if text:
        ingest_job = ingest_text_job(spark, folder, stage)
        return read_output_stream(ingest_job, LINES_SCHEMA).withColumnRenamed(
            "value", _LINE_COLUMNS[feed]
        ), [ingest_job]
    if reorder_delay:
        reorder_job = reordering_job(
            read_feed(spark, folder, feed), reorder_delay, stage
        )
        return read_output_stream(reorder_job, SCHEMAS[feed]), [reorder_job]
    return read_feed(spark, folder, feed), []


def _build_job(
    spark: SparkSession, command: JobCommand, folders: JobFolders, **given
) -> StreamJob:
    streams, stages = [], []
    text, reorder_delay, wall_clock = (
        given.pop(name, None) for name in ("text", "reorder", "wall_clock")
    )
    for arg_name, feed in command.inputs.items():
        stream, upstream_jobs = _open_feed(
            spark,
            given.pop(arg_name),
            feed,
            folders.stage(arg_name),
            text,
            reorder_delay,
        )
        streams.append(stream)
        stages += upstream_jobs
    given = {
        name: dict(value) if isinstance(value, list) else value
        for name, value in given.items()
    }
    if rule_params := {
        name: given.pop(name) for name in _FRAUD_RULE_PARAMS if name in given
    }:
        given["rule"] = FraudRule(**rule_params)
    if "sink" in given:
        given["sink"] = HttpSink(given["sink"])
    if "accounts" in given:
        given["accounts"] = spark.read.parquet(given["accounts"])
    if (text or wall_clock or reorder_delay) and "tolerance" in command.parameters:
        # Arrival timestamps and reordering both yield a time-ordered feed, so windows need no allowed lateness.
        given.setdefault("tolerance", timedelta(0))
    build = partial(command.build, folders=folders, **given)
    job = (
        wall_clock_job(streams[0], build, folders)
        if wall_clock
        else build(*(streams or [spark]))
    )
    return job.after(*stages)


def run_job(
    spark: SparkSession,
    command: JobCommand,
    output: str,
    until: str,
    interval: timedelta = SAVE_INTERVAL,
    restarts: int = RESTARTS,
    restart_delay: timedelta = RESTART_DELAY,
    state: str | None = None,
    **given,
) -> None:
    job = _build_job(
        spark, command, JobFolders(output, state or f"{output}/_state"), **given
    )
    runners = {
        "stopped": partial(job.run, interval),
        "caught-up": job.catch_up,
        "end": job.run_to_end,
    }
    run_with_restarts(runners[until], restarts, restart_delay)


def run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a query on a folder of tables, and write or preview its result."""
    result_df = QUERIES[name](spark, tables)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def run_gate(spark: SparkSession, source: str, output: str, **given) -> None:
    """Check a load of text lines for a forbidden word, and set those lines aside or stop the load."""
    validate_and_publish(
        spark.read.schema(LINES_SCHEMA).parquet(source), output, **given
    )


def run_export(
    spark: SparkSession,
    source: str,
    sink: list[tuple[str, str]],
    without: Sequence[str] = (),
) -> None:
    """Post each row of a Parquet table to an HTTP endpoint as a JSON object."""
    HttpSink(dict(sink)).post(spark.read.parquet(source).drop(*without))


def run_copy(
    spark: SparkSession, connection: list[tuple[str, str]], table: str, output: str
) -> None:
    """Register a relational database as a catalog and write a full snapshot of one of its tables."""
    register_catalog(spark, table.partition(".")[0], dict(connection))
    snapshot_table(spark, table, output)


def _add_job_arguments(parser: ArgumentParser, command: JobCommand) -> None:
    for arg_name, feed in command.inputs.items():
        parser.add_argument(
            f"--{arg_name}",
            **_FOLDER_ARG,
            help=f"a growing folder of Parquet files: {SCHEMAS[feed]}",
        )
    inputs = list(command.inputs.values())
    if inputs and all(feed in _LINE_COLUMNS for feed in inputs):
        parser.add_argument(
            "--text",
            action="store_true",
            help="read text files or socket://HOST:PORT, stamping lines",
        )
    if inputs and all(SCHEMAS[feed].startswith("seq BIGINT, ts ") for feed in inputs):
        parser.add_argument(
            "--reorder",
            **_DURATION_ARG,
            help="how long to wait for stamped rows that are stored out of order",
        )
    build_params = inspect.signature(command.build).parameters
    for name in command.parameters:
        required = (
            name in build_params
            and build_params[name].default is inspect.Parameter.empty
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", **{**PARAMETERS[name], "required": required}
        )
    parser.add_argument("--output", **_FOLDER_ARG, help="where the results go")
    parser.add_argument(
        "--state",
        type=path,
        metavar="FOLDER",
        help="where progress is saved (OUTPUT/_state)",
    )
    parser.add_argument(
        "--until",
        choices=("stopped", "caught-up", "end"),
        default=command.until,
        help="run for ever, stop once the present input is done, or also close the last windows then (%(default)s)",
    )
    parser.add_argument(
        "--interval",
        **_DURATION_ARG,
        help="time between batches, each of which saves the state (10)",
    )
    parser.add_argument(
        "--restarts", type=int, help="how often to restart after a failure (2)"
    )
    parser.add_argument(
        "--restart-delay", **_DURATION_ARG, help="time to wait before a restart (10)"
    )
    parser.set_defaults(command=command)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="weirline", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, doc_source: Callable | None = None
    ) -> ArgumentParser:
        description = inspect.getdoc(doc_source or handler).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=description, argument_default=SUPPRESS
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, command in JOBS.items():
        _add_job_arguments(add_command(name, run_job, command.build), command)

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--tables",
        **_FOLDER_ARG,
        help="the folder that holds the tables as <name>.parquet",
    )
    query_parser.add_argument(
        "--output", type=path, metavar="FOLDER", help="a new folder for the result"
    )

    gate_parser = add_command("gate", run_gate)
    gate_parser.add_argument(
        "--source", **_FOLDER_ARG, help=f"Parquet files: {LINES_SCHEMA}"
    )
    gate_parser.add_argument(
        "--output", **_FOLDER_ARG, help="where the clean lines and the quarantine go"
    )
    gate_parser.add_argument("--mode", choices=("quarantine", "fail"))
    gate_parser.add_argument("--word", help="the forbidden word")

    export_parser = add_command("export", run_export)
    export_parser.add_argument("--source", **_FOLDER_ARG, help="the Parquet table")
    export_parser.add_argument("--sink", **PARAMETERS["sink"], required=True)
    export_parser.add_argument(
        "--without", nargs="+", metavar="COLUMN", help="columns to leave out"
    )

    copy_parser = add_command("copy-table", run_copy)
    copy_parser.add_argument(
        "--connection", **_OPTIONS_ARG, required=True, help="JDBC options, at least url"
    )
    copy_parser.add_argument(
        "--table",
        required=True,
        metavar="CATALOG.SCHEMA.TABLE",
        help="the catalog's name is free",
    )
    copy_parser.add_argument("--output", **_FOLDER_ARG, help="where the copy goes")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("weirline").setLevel(logging.INFO)
    try:
        args.pop("run")(
            SparkSession.getActiveSession() or build_session("weirline"), **args
        )
    except (ValueError, AnalysisException) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    except KeyboardInterrupt:
        parser.exit(130, f"{parser.prog}: stopped\n")
