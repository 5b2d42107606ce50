from __future__ import annotations

import pytest

from lulltrack.cli import main
from lulltrack.plans.catalog import JOBS
from lulltrack.sources.stored_table import StoredTable
from tests.support import to_multiset


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "track --table t",
        "track --text in",
        "track --socket nowhere --table t",
        "track --text in --table t --idle 0",
        "run no_such_job data",
        "--conf nonsense jobs",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_track_resumes_from_checkpoint(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    input_dir.mkdir()
    for name, text in (("first", "a b a\r\n"), ("second", "b é")):
        (input_dir / name).write_text(text, encoding="utf-8")
        main(
            [
                "track",
                "--text",
                str(input_dir),
                "--table",
                table_path,
                "--until-caught-up",
            ]
        )
    counts_df = (
        StoredTable(spark, table_path).read().select("id", "num_events", "expired")
    )
    assert to_multiset(counts_df) == to_multiset(
        [("a", 2, False), ("b", 2, False), ("é", 1, False)]
    )
    main(["show", table_path])
    assert "num_events" in capsys.readouterr().out


def test_tailed_file_is_tracked_across_state_migration_then_audited_and_published(
    spark, tmp_path, capsys
):
    table_path, log_path, progress_path = (
        str(tmp_path / name) for name in ("table", "log", "progress")
    )
    (tmp_path / "logs").mkdir()

    def append_and_track(text: str) -> None:
        with open(tmp_path / "logs" / "feed", "a", encoding="utf-8") as file:
            file.write(text)
        track_args = [
            "--table",
            table_path,
            "--log",
            log_path,
            "--progress",
            progress_path,
            "--batch-bytes",
            "6",
        ]
        main(
            [
                "track",
                "--follow",
                str(tmp_path / "logs"),
                *track_args,
                "--until-caught-up",
            ]
        )

    append_and_track("a b a\nspl")
    main(["move", table_path, "--partitions", "3"])
    append_and_track("it b\n")
    expected_counts = to_multiset([("a", 2), ("b", 2), ("split", 1)])
    assert (
        to_multiset(StoredTable(spark, table_path).read().select("id", "num_events"))
        == expected_counts
    )

    main(["changes", table_path, "--log", log_path])
    main(["progress", progress_path])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|split|added|" in stdout and "open_sessions" in stdout
    main(["publish", table_path, "--name", "followed", "--to", f"{tmp_path}/editions"])
    assert (
        to_multiset(spark.table("followed").select("id", "num_events"))
        == expected_counts
    )


def test_run_command_writes_job_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "totals")
    main(["run", "session_totals", awkward_dir, "--output", output_path])
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        JOBS["session_totals"](spark, awkward_dir)
    )
