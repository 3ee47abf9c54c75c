"""Tests for the Kafka schema and options, the synthetic feed, and shared working directories."""

import json
import math
from types import SimpleNamespace

import numpy as np
import pytest

from roadpace.functions.times import epoch_us
from roadpace.jobs.publishing import to_records
from roadpace.operators.lines import parse_lines
from roadpace.plans import storage
from roadpace.session import new_work_folder
from roadpace.sources import topic
from roadpace.sources.files import Location
from roadpace.sources.store import Store
from roadpace.sources.synthetic import SyntheticFeed
from roadpace.sources.tables import read_table
from roadpace.streaming.landing import LandReadings
from tests.compare import assert_rows_equal, collect_rows
from tests.feeds import JobHarness
from tests.tables import COLUMNS, make_df, make_on_time_readings


def test_records_round_trip_through_kafka_connector_schema(spark):
    records_df = to_records(
        make_df(spark, "sensor_readings", [(2**40, 0, 7, [1.0], 0)]), partitions=1
    )
    # Simulate the metadata columns that the broker adds to a record.
    consumed_df = topic.to_connector(records_df).selectExpr(
        "*", "5L AS offset", "timestamp_micros(9) AS timestamp", "0 AS timestampType"
    )
    assert_rows_equal(
        topic.from_connector(consumed_df).selectExpr(
            *COLUMNS["topic_records"], topic.SEQ_HEADER_EXPR
        ),
        [(5, "Sensoren", 0, 9, b"SpeedSensor", b"1970-01-01T00:00:00Z;7;1.00", 2**40)],
    )


def test_kafka_reader_starts_from_saved_or_earliest_offsets():
    assert topic.reader_options("kafka://a:1,b:2", None) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribePattern": ".*",
        "startingOffsets": "earliest",
    }
    resume_options = topic.reader_options("kafka://a:1", "roads", {1: 42}, partitions=3)
    assert resume_options["subscribe"] == "roads"
    assert json.loads(resume_options["startingOffsets"]) == {
        "roads": {"0": -2, "1": 42, "2": -2}
    }


def assert_proportion(outcomes, probability):
    assert abs(np.mean(outcomes) - probability) <= 5 * math.sqrt(
        probability * (1 - probability) / len(outcomes)
    )


def test_synthetic_feed_matches_configured_distributions(spark, larger_dir):
    readings_df = storage.generate_readings(spark, larger_dir)
    line_numbers, timestamps, sensors, speed_arrays, _ = zip(
        *sorted(collect_rows(readings_df)), strict=True
    )
    assert list(line_numbers) == list(
        range(read_table(spark, larger_dir, "sensor_readings").count())
    )
    assert timestamps[0] == epoch_us("2025-03-11T23:00:00Z")
    assert set(np.diff(timestamps)) == set(range(1_000_000, 2_000_000, 1_000))
    assert set(map(len, speed_arrays)) == {0, 3} and set(sensors) == set(range(10))
    speeds = np.concatenate(speed_arrays)
    assert_proportion([not speeds for speeds in speed_arrays], 0.08)
    assert_proportion(speeds < 0, 0.1)
    for bucket in range(10):
        assert_proportion(np.array(sensors) == bucket, 0.1)
        assert_proportion(abs(speeds) // 10 == bucket, 0.1)


def test_synthetic_lines_round_trip_and_are_deterministic_per_seed(spark):
    def generate(n_rows, seed):
        feed = SyntheticFeed(
            sensors=2, speeds_per_reading=5, min_speed=1, max_speed=2, seed=seed
        )
        return feed.generate(spark, n_rows)

    expected = collect_rows(generate(200, seed=1))
    parsed_df = parse_lines(
        generate(900, seed=1).select("line_no", "line"), "line", integer_ids=True
    )
    result_df = parsed_df.filter("line_no < 200").select(
        "line_no", "ts", "sensor_id", "speeds", "line"
    )
    assert_rows_equal(result_df, expected)
    assert all(1 <= abs(speed) <= 2 for row in expected for speed in row[3])
    assert collect_rows(generate(200, seed=2)) != expected


@pytest.mark.parametrize(
    "wrong", [{"sensors": 0}, {"min_speed": 101}, {"empty_chance": 2}]
)
def test_synthetic_feed_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        SyntheticFeed(**wrong)


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_work_folder_requires_shared_checkpoint_dir():
    assert new_work_folder(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(make_stub_session("yarn", None), "x")


def test_backfill_is_split_into_batches_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadpace.sources.tables.BATCH_BYTES_PER_PARTITION", 1)
    harness = JobHarness(spark, tmp_path, LandReadings(), "sensor_readings")
    for reading in make_on_time_readings((0, 1, [1.0]), (1, 1, [2.0]), (2, 1, [3.0])):
        harness.deliver([reading])
    harness.job.run(spark, harness.source, harness.output, harness.progress)
    assert harness.read("readings").count() == 3
    assert Store(spark, harness.output).state["batch_id"] == 2


def test_glob_preserves_special_characters_in_names(spark, tmp_path):
    names = ["a, b", "line\nbreak", "Süd [1]"]
    for name in names:
        (tmp_path / name).mkdir()
    folder = Location(spark, str(tmp_path))
    assert sorted(folder.glob("*")) == sorted(f"{folder.path}/{name}" for name in names)
    assert folder.glob("S*") == [f"{folder.path}/Süd [1]"]
    assert folder.glob("missing") == folder.glob("missing*") == []
