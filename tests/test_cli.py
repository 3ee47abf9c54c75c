"""Test the command-line interface."""

import pytest

from roadpace.cli import LOAD_JOBS, STREAM_JOBS, build_parser, main
from roadpace.plans.catalog import all_queries
from roadpace.plans.records import REPLAY_GROUP, RESUME_TOPIC_SQL
from roadpace.sources.tables import table_path
from tests.compare import assert_matches_sql


def test_end_to_end_from_generated_logs_to_alert_report(spark, tmp_path, capsys):
    log_dir, output, checkpoint_dir = (
        str(tmp_path / name) for name in ("logs", "output", "progress")
    )
    main(["generate", log_dir, "200", "--sensors", "2", "--show", "0"])
    main(
        [
            "jam-alert",
            log_dir,
            output,
            checkpoint_dir,
            "--plain-text",
            "--threshold-kmh",
            "50",
        ]
    )
    assert "speed_difference" in capsys.readouterr().out
    main(["read", output, "alert_report"])
    assert "SpeedDrop: " in capsys.readouterr().out
    main(["read", output, "alerts", "--save", str(tmp_path / "snapshot")])
    assert spark.read.parquet(str(tmp_path / "snapshot")).first().speed_difference > 50
    with pytest.raises(SystemExit, match="alert_report"):
        main(["read", output, "no_such_table"])


def test_query_result_can_be_saved(spark, sample_dir, tmp_path):
    main(["query", "event_time_bounds", sample_dir, "--save", str(tmp_path / "bounds")])
    assert spark.read.parquet(str(tmp_path / "bounds")).first().spans_window


def test_resume_topic_starts_from_committed_group_offsets(spark, awkward_dir, tmp_path):
    topic_path, commits_path = (
        table_path(awkward_dir, name) for name in ("topic_records", "offset_commits")
    )
    output, checkpoint_dir, save_dir = (
        str(tmp_path / name) for name in ("output", "progress", "saved")
    )
    main(
        [
            "resume-topic",
            topic_path,
            output,
            checkpoint_dir,
            commits_path,
            REPLAY_GROUP,
            "--save",
            save_dir,
        ]
    )
    assert_matches_sql(spark.read.parquet(save_dir), RESUME_TOPIC_SQL, awkward_dir)


def test_queries_are_listed_and_described(capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["queries", "consumer_lag"])
    assert "n_pending" in capsys.readouterr().out


def test_arguments_are_parsed_by_type():
    parse = build_parser().parse_args
    assert parse(["replay-topic", "a", "b", "c", "--start", "0=5,1=7"]).start == {
        0: 5,
        1: 7,
    }
    assert (
        parse(["tumbling-speed", "a", "b", "c", "--max-delay-s", "none"]).max_delay_s
        is None
    )
    assert (
        parse(["anchored-route", "a", "b", "c", "--no-open-start"]).open_start is False
    )
    with pytest.raises(SystemExit):
        parse(["anchored-means", "a", "b", "c"])


@pytest.mark.parametrize("command", [*STREAM_JOBS, *LOAD_JOBS, "query", "publish"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert f"roadpace {command}" in capsys.readouterr().out
