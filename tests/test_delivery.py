"""Test publishing, consumer groups, repairs and stored histories. All input is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from roadpace.jobs.history import list_history
from roadpace.jobs.log_files import load_lines
from roadpace.jobs.publishing import PublishStream, publish_readings
from roadpace.jobs.reader_groups import ConsumerGroupReader
from roadpace.jobs.repairs import repair_quarantine
from roadpace.jobs.topic_windows import TumblingSpeedJob
from roadpace.operators.offsets import compute_consumer_lag
from roadpace.plans import cleaning, jobs, records
from roadpace.sources.files import Location
from roadpace.sources.store import Store
from roadpace.sources.tables import read_parquet
from roadpace.streaming.moving import LiveMovingMeans
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.feeds import JobHarness
from tests.tables import SECOND, make_df, make_on_time_readings, write_table


def crash(*_):
    raise OSError("the machine is gone")


def assert_contiguous_offsets(published_df):
    rows = collect_rows(published_df.select("partition_no", "record_offset"))
    for partition in (0, 1):
        offsets = sorted(
            offset for partition_no, offset in rows if partition_no == partition
        )
        assert offsets and offsets == list(range(len(offsets)))


def test_publishes_exactly_once_across_retry_and_rerun(spark, tmp_path, monkeypatch):
    readings = make_on_time_readings(*((n, 1, [2.0]) for n in range(20)), (0, 1, None))
    topic_dir = str(tmp_path / "topic")
    output = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="is gone"):
        patch.setattr(Location, "move", crash)
        publish_readings(
            make_df(spark, "sensor_readings", readings[:9]), topic_dir, output
        )
    for _ in range(2):
        published_df = publish_readings(
            make_df(spark, "sensor_readings", readings), topic_dir, output
        )
    assert_rows_equal(published_df.select("seq"), [(n,) for n in range(20)])
    outcomes = Store(spark, output).read("outcomes").select("partition_no", "n_sent")
    assert_rows_equal(
        outcomes, collect_rows(published_df.groupBy("partition_no").count())
    )
    assert Store(spark, output).read("quarantine").count() == 1


@pytest.mark.parametrize(
    "failing", [(Location, "move"), (Store, "append")], ids=["send", "note"]
)
def test_publish_stream_recovers_from_crash(spark, tmp_path, monkeypatch, failing):
    topic_dir = str(tmp_path / "topic")
    harness = JobHarness(
        spark, tmp_path, PublishStream(destination=topic_dir), "sensor_readings"
    )
    readings = make_on_time_readings(
        *((n, 1, [10.0]) for n in range(30)), (0, None, [])
    )
    rows_before_crash = collect_rows(harness.run(readings[0::3]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(*failing, crash)
        harness.run(readings[1::3])
    published_df = harness.run(readings[2::3])
    assert_rows_equal(published_df.select("seq"), [(n,) for n in range(30)])
    assert_contiguous_offsets(published_df)
    assert set(rows_before_crash) < set(collect_rows(published_df))
    assert_rows_equal(
        harness.read("receipts"),
        collect_rows(published_df.drop("record_key", "record_value")),
    )
    partition_counts = collect_rows(published_df.groupBy("partition_no").count())
    assert_rows_equal(
        harness.read("outcomes"),
        [("Sensoren", p, n, 0, n - 1) for p, n in partition_counts],
    )
    assert_rows_equal(
        harness.read("quarantine").select("seq", "reason"), [(30, "no_sensor")]
    )
    means = TumblingSpeedJob().run(
        spark, topic_dir, str(tmp_path / "means"), str(tmp_path / "read")
    )
    assert_rows_equal(means.select("n_speeds", "avg_speed"), [(30, 36.0)])


def test_stream_publish_job_writes_encoded_readings(spark, sample_dir):
    published_df = jobs.stream_publish_job(spark, sample_dir)
    lines = collect_rows(cleaning.encode_readings(spark, sample_dir))
    assert_rows_equal(published_df.select("seq", "record_value"), lines)
    assert_contiguous_offsets(published_df)


def test_consumer_group_resumes_from_committed_offsets_until_lag_is_zero(
    spark, tmp_path
):
    def make_record(offset, partition=0):
        return offset, "Sensoren", partition, offset * SECOND, None, b"x"

    harness = JobHarness(spark, tmp_path, None, "topic_records")
    commits_dir = tmp_path / "commits"
    commits_dir.mkdir()
    existing_commits = [(7, "g", "Sensoren", 0, 9, 0), (8, "g", "Sensoren", 0, 2, 0)]
    write_table(commits_dir / "earlier.parquet", "offset_commits", existing_commits)
    harness.deliver(
        [make_record(1), make_record(2), make_record(6), make_record(0, partition=1)]
    )
    harness.deliver([make_record(2), make_record(4), make_record(8)])

    def run_consumer(**limits):
        progress = ConsumerGroupReader(group="g").run(
            spark, harness.source, harness.output, str(commits_dir), **limits
        )
        return progress.drop("group_name", "commit_id")

    assert_rows_equal(run_consumer(until={0: 7, 1: 0}, batch_limit=1), [(0, 2, 3, 7)])
    assert_rows_equal(run_consumer(), [(0, 2, 4, 9), (1, None, 1, 1)])
    commits = read_parquet(spark, str(commits_dir), "offset_commits")
    # The first batch contained offset 6, but its commit stops at 4, which was not yet stored.
    new_commits = commits.filter("commit_id > 8").select(
        "commit_id", "partition_no", "next_offset"
    )
    assert_rows_equal(new_commits, [(9, 0, 4), (10, 0, 7), (11, 0, 9), (12, 1, 1)])
    lag = compute_consumer_lag(
        commits, read_parquet(spark, harness.source, "topic_records")
    )
    assert_rows_equal(lag.select("n_pending"), [(0,), (0,)])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_two_consumer_groups_catch_up_to_end_of_topic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    progress = records.group_progress_job(spark, data_dir)
    sql = f"""WITH starts AS (
            SELECT group_name, partition_no, arg_max(next_offset, commit_id) AS start_offset
            FROM offset_commits WHERE topic = 'Sensoren' AND group_name IN {records.LIVE_GROUPS}
            GROUP BY ALL),
        offered AS (
            SELECT DISTINCT unnest({[*records.LIVE_GROUPS]}) AS group_name, partition_no,
                record_offset AS place
            FROM topic_records WHERE topic = 'Sensoren')
        SELECT group_name, partition_no, start_offset, count(unread) AS n_delivered,
            coalesce(max(unread) + 1, start_offset) AS next_offset
        FROM (
            SELECT *, if(place < start_offset, NULL, place) AS unread
            FROM starts FULL JOIN offered USING (group_name, partition_no))
        GROUP BY 1, 2, 3"""
    assert_matches_sql(progress.drop("commit_id"), sql, data_dir)
    assert progress.select("commit_id").distinct().count() == progress.count()


def test_repair_fixes_only_formatting_and_is_idempotent(spark, tmp_path, monkeypatch):
    ts, output = "1970-01-01T00:00:00Z", str(tmp_path)
    lines = [f"{ts};1;5", f"\ufeff {ts},2,1.5", f"{ts};3,a;;2,5 m/s", f"{ts};4;-1,0"]
    lines += [f"{ts};5;1 M/S", None]
    load_lines(
        make_df(
            spark, "sensor_lines", [(n, "a", line) for n, line in enumerate(lines)]
        ),
        output,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="is gone"):
        patch.setattr(Store, "start_over", crash)
        repair_quarantine(spark, output, output)
    for _ in range(2):
        repairs = repair_quarantine(spark, output, output)
    assert_rows_equal(
        repairs.drop("file_name"),
        [
            (1, "recovered", 0, "2", [1.5]),
            (2, "recovered", 0, "3,a", [2.5]),
            (3, "dropped", 0, "4", [-1.0]),
            (4, "malformed", None, None, None),
            (5, "malformed", None, None, None),
        ],
    )
    store = Store(spark, output)
    assert_rows_equal(
        store.read("readings").select("sensor_id"), [("1",), ("2",), ("3,a",)]
    )
    assert_rows_equal(
        store.read("quarantine").select("line_text"), [(lines[4],), (None,)]
    )


def test_list_history_returns_moving_means_without_modifying_directory(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, LiveMovingMeans(), "sensor_readings")
    harness.run(
        make_on_time_readings((1, 1, [10.0, 20.0]), (1, 2, [5.0]), (2, 2, [15.0])),
        end_of_input=True,
    )
    files_before = set(tmp_path.rglob("*"))
    expected = [(SECOND, 1, 54.0, 2), (SECOND, 2, 18.0, 2), (2 * SECOND, 2, 36.0, 1)]
    assert_rows_equal(list_history(spark, harness.output), expected)
    assert set(tmp_path.rglob("*")) == files_before
    with pytest.raises(ValueError, match="no history"):
        list_history(spark, harness.source)
