import pytest

from tests.support import (
    Feed,
    assert_matches_sql,
    row_multiset,
    make_feed_rows,
    text_lines,
)
from weirline.cli import JOBS, main
from weirline.plans.polls.sql import FEED_HEALTH
from weirline.sinks.output import Output
from weirline.sources.tables import table_path


def run(*arguments) -> None:
    main([str(argument) for argument in arguments])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("word-count --output x", "required: --source"),
        ("word-count --source= --output x", "must not be blank"),
        ("word-count --source x --output x --width -1", "not a length of time"),
        ("durations --source x --output x --limit soon", "invalid seconds value"),
        ("durations --source /no/such/folder --output x", "does not exist"),
        ("word-count --text --source socket://nowhere --output x", "HOST:PORT"),
        ("fraud-notifications --source x --output x", "required: --sink"),
        ("poll --source-options url --output x", "NAME=VALUE"),
        (
            "spend-report --source-options connector=http url=a --sink-options connector=http url= --output x",
            "blank",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments.split())
    assert exc_info.value.code
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    "name", [name for name, command in JOBS.items() if command.inputs]
)
def test_feed_job_starts_and_stops_on_empty_input(spark, tmp_path, awkward_dir, name):
    command = JOBS[name]
    input_args = [
        f"--{argument}={Feed(spark, tmp_path, feed).folder}"
        for argument, feed in command.inputs.items()
    ]
    required_params = {
        "accounts": table_path(awkward_dir, "accounts"),
        "sink": "url=receiver.invalid",
    }
    extra_args = [
        f"--{parameter}={value}"
        for parameter, value in required_params.items()
        if parameter in command.parameters
    ]
    run(
        name,
        *input_args,
        *extra_args,
        "--output",
        tmp_path / "out",
        "--until",
        "end",
        "--restarts",
        0,
    )
    assert not spark.streams.active


def test_word_count_reads_plain_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.txt").write_text("a b\na\n")
    run(
        "word-count",
        "--text",
        "--source",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
        "--until",
        "end",
    )
    assert text_lines(tmp_path / "out" / "lines") == ["a : 2", "b : 1"]


def test_job_applies_parameters_and_resumes_on_next_run(spark, tmp_path):
    feed = Feed(spark, tmp_path, "card_payments")
    for payment in make_feed_rows((0, 7, 2.0), (1, 7, 600.0)):
        feed.deliver([payment])
        run(
            "fraud-alerts",
            "--source",
            feed.folder,
            f"--output={tmp_path}/out",
            "--small-below=5",
            "--until=caught-up",
        )
    assert row_multiset(
        Output(spark, str(tmp_path / "out")).read(), "account_id"
    ) == row_multiset([(7,)])


def test_running_total_terminates_automatically(spark, tmp_path, awkward_dir):
    run(
        "running-total",
        "--source",
        table_path(awkward_dir, "number_feed"),
        "--output",
        tmp_path,
        "--restarts",
        0,
    )
    assert len(text_lines(tmp_path / "lines")) == 200


def test_runs_query_by_name(spark, tmp_path, awkward_dir):
    run(
        "query",
        "poll_feed_health",
        "--tables",
        awkward_dir,
        "--output",
        tmp_path / "out",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), awkward_dir, FEED_HEALTH
    )


def test_gate_command_aborts_load_on_validation_failure(
    spark, tmp_path, awkward_dir, capsys
):
    with pytest.raises(SystemExit):
        run(
            "gate",
            "--source",
            table_path(awkward_dir, "text_lines"),
            "--output",
            tmp_path,
            "--mode",
            "fail",
        )
    assert "forbidden word" in capsys.readouterr().err
