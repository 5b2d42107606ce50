"""The command line: track a live stream of lines, look after its table, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lulltrack.defaults import BATCH_BYTES, IDLE_TIMEOUT_MS, TICK_MS
from lulltrack.functions.clock import SECOND_MS
from lulltrack.plans.catalog import JOBS
from lulltrack.sources.editions import SnapshotStore
from lulltrack.sources.growing import tail_lines
from lulltrack.sources.lines import (
    stream_socket_lines,
    stream_parquet_lines,
    stream_text_file_lines,
)
from lulltrack.sources.stored_table import StoredTable
from lulltrack.streaming.handover import CheckpointManager
from lulltrack.streaming.progress import ProgressLog
from lulltrack.streaming.runner import RunOptions, await_all, source_returned_no_input
from lulltrack.streaming.state_history import state_changes
from lulltrack.streaming.tracking import CLOCKS, track_lines
from lulltrack.streaming.wall_clock import WallClockJob


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lulltrack", description=__doc__)
    parser.add_argument(
        "--conf",
        metavar="NAME=VALUE",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting; Spark's web page is off unless it is turned on here",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    _add_track_arguments(
        subparsers.add_parser(
            "track", help="keep each word's latest session in a table"
        )
    )

    show_parser = subparsers.add_parser("show", help="print rows of a stored table")
    show_parser.set_defaults(command=_show_table)
    show_parser.add_argument("path")

    progress_parser = subparsers.add_parser(
        "progress", help="print the latest rows of a progress log"
    )
    progress_parser.set_defaults(command=_show_progress)
    progress_parser.add_argument("path")

    move_parser = subparsers.add_parser(
        "move", help="divide the state of a stopped wall-clock job anew"
    )
    move_parser.set_defaults(command=_run_move)
    move_parser.add_argument("table", metavar="PATH")
    move_parser.add_argument("--partitions", type=int, required=True)

    changes_parser = subparsers.add_parser(
        "changes", help="print how a wall-clock job's state has changed"
    )
    changes_parser.set_defaults(command=_changes)
    changes_parser.add_argument("table", metavar="PATH")
    changes_parser.add_argument("--first", metavar="BATCH", type=int)
    changes_parser.add_argument("--last", metavar="BATCH", type=int)
    changes_parser.add_argument(
        "--log", metavar="PATH", help="fail unless they match these updates"
    )

    publish_parser = subparsers.add_parser(
        "publish", help="merge a session table into a day's edition"
    )
    publish_parser.set_defaults(command=_publish)
    publish_parser.add_argument("table", metavar="PATH")
    publish_parser.add_argument(
        "--name", required=True, help="the editions' name in the catalog"
    )
    publish_parser.add_argument(
        "--to", metavar="PATH", required=True, help="the editions' folder"
    )
    publish_parser.add_argument(
        "--date", type=date.fromisoformat, help="default: today, in UTC"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of tables"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", metavar="JOB", choices=JOBS)
    run_parser.add_argument("data_dir", metavar="FOLDER")
    run_parser.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder; default: print rows"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _add_track_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_track)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--text", metavar="FOLDER", help="finished UTF-8 text files"
    )
    source_group.add_argument(
        "--follow", metavar="FOLDER", help="UTF-8 text files that grow"
    )
    source_group.add_argument(
        "--lines", metavar="FOLDER", help="Parquet files of line, arrived_at"
    )
    source_group.add_argument(
        "--socket", metavar="HOST:PORT", type=_parse_endpoint, help="a TCP endpoint"
    )
    parser.add_argument(
        "--table", metavar="PATH", required=True, help="the session table"
    )
    parser.add_argument(
        "--clock",
        choices=CLOCKS,
        help="what expires sessions (default: arrival for --lines, otherwise wall)",
    )
    parser.add_argument(
        "--idle", metavar="SECONDS", type=_parse_seconds_to_ms, default=IDLE_TIMEOUT_MS
    )
    parser.add_argument(
        "--trigger", metavar="SECONDS", type=_parse_seconds_to_ms, default=TICK_MS
    )
    parser.add_argument(
        "--delay",
        metavar="SECONDS",
        type=_parse_seconds_to_ms,
        help="how long the arrival clock waits for lines that are out of order",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most input of one micro-batch",
    )
    parser.add_argument(
        "--log", metavar="PATH", help="a table to append all updates to"
    )
    parser.add_argument(
        "--progress", metavar="PATH", help="log and print each batch's figures"
    )
    parser.add_argument(
        "--merge-into",
        metavar="NAME",
        help="a catalog table to keep equal, in a format with MERGE",
    )
    parser.add_argument("--name", help="the name of the streaming query")
    parser.add_argument(
        "--reset", action="store_true", help="empty the table and start afresh"
    )
    parser.add_argument(
        "--until-caught-up", action="store_true", help="stop when input is used up"
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_endpoint(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not host or not port.isdigit():
        raise argparse.ArgumentTypeError(f"expected HOST:PORT, not {text!r}")
    return host, int(port)


def _parse_seconds_to_ms(seconds: str) -> int:
    milliseconds = round(float(seconds) * SECOND_MS)
    if milliseconds <= 0:
        raise argparse.ArgumentTypeError(f"expected a positive time, not {seconds}")
    return milliseconds


def _spark(arguments: argparse.Namespace) -> SparkSession:
    spark_conf = {"spark.ui.enabled": "false", **dict(arguments.conf)}
    return (
        SparkSession.builder.appName("lulltrack").config(map=spark_conf).getOrCreate()
    )


def _create_line_source(arguments: argparse.Namespace) -> DataFrame:
    spark = _spark(arguments)
    source_options = {"batch_bytes": arguments.batch_bytes}
    if arguments.socket:
        return stream_socket_lines(spark, *arguments.socket)
    if arguments.follow:
        return tail_lines(spark, arguments.follow, **source_options)
    if arguments.text:
        return stream_text_file_lines(spark, arguments.text, **source_options)
    return stream_parquet_lines(spark, arguments.lines, **source_options)


def _run_track(arguments: argparse.Namespace) -> None:
    if arguments.progress:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger(ProgressLog.__module__).setLevel(logging.INFO)
    # Tailed files cannot report the end of input to Spark, so catch up one micro-batch per run.
    single_batch = bool(arguments.follow) and arguments.until_caught_up
    start = partial(
        track_lines,
        _create_line_source(arguments),
        arguments.table,
        clock=arguments.clock or ("arrival" if arguments.lines else "wall"),
        idle_ms=arguments.idle,
        delay_ms=arguments.delay,
        log_path=arguments.log,
        progress_path=arguments.progress,
        catalog_table=arguments.merge_into,
        options=RunOptions(
            arguments.name, arguments.trigger, arguments.until_caught_up, single_batch
        ),
    )
    await_all(query := start(reset=arguments.reset))
    while single_batch and not source_returned_no_input(query.lastProgress):
        await_all(query := start())


def _show_table(arguments: argparse.Namespace) -> None:
    StoredTable(_spark(arguments), arguments.path).read().show()


def _show_progress(arguments: argparse.Namespace) -> None:
    progress_df = ProgressLog(_spark(arguments), arguments.path).read()
    progress_df.orderBy(F.desc("fired_at"), F.desc("batch_id")).drop("query_id").show()


def _create_wall_clock_job(
    arguments: argparse.Namespace, log_path: str | None = None
) -> WallClockJob:
    table = StoredTable(_spark(arguments), arguments.table)
    if not CheckpointManager(table).has_run:
        raise SystemExit(f"no wall-clock job has run on {table.path}")
    return WallClockJob(table.spark, table.path, log_path=log_path)


def _run_move(arguments: argparse.Namespace) -> None:
    _create_wall_clock_job(arguments).move(arguments.partitions)


def _changes(arguments: argparse.Namespace) -> None:
    job = _create_wall_clock_job(arguments, arguments.log)
    batch_range = (arguments.first, arguments.last)
    if job.log:
        changes_df = job.audited_changes(*batch_range)
    else:
        changes_df = state_changes(job.table.spark, job.checkpoints.path, *batch_range)
    changes_df.orderBy(F.desc("batch_id"), "id").show()


def _publish(arguments: argparse.Namespace) -> None:
    table = StoredTable(_spark(arguments), arguments.table)
    snapshot_date = arguments.date or datetime.now(UTC).date()
    # Treat the whole table as one batch of updates, with the snapshot date as its batch ID.
    updates_df = table.read().withColumn(
        "batch_id", F.lit(int(f"{snapshot_date:%Y%m%d}"))
    )
    snapshot_store = SnapshotStore(table.spark, arguments.name, arguments.to)
    snapshot_store.publish(snapshot_date, updates_df)
    print(
        snapshot_store.table_name(snapshot_date), snapshot_store.folder(snapshot_date)
    )


def _run(arguments: argparse.Namespace) -> None:
    result_df = JOBS[arguments.job](_spark(arguments), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
