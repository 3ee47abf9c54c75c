"""Test reruns and failures of load, log file, report and publish jobs. All input is synthetic."""

import re

import pytest
from py4j.protocol import Py4JJavaError

from roadpace.functions.times import epoch_us
from roadpace.jobs.exports import write_report
from roadpace.jobs.loads import DailyTotals, ReplaceWindows, UpsertMeans
from roadpace.jobs.log_files import load_lines, load_logs, load_whole_files
from roadpace.jobs.publishing import publish_readings
from roadpace.jobs.topic_windows import ArrivalMeanJob
from roadpace.operators.means import compute_sensor_means
from roadpace.operators.readings import filter_usable_events
from roadpace.plans import cleaning, jobs, storage
from roadpace.plans.shared_sql import event_means_sql
from roadpace.sources.files import Location
from roadpace.sources.store import Store
from roadpace.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.tables import SECOND, make_df, make_sensor_line, make_on_time_readings


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(UpsertMeans(), storage.SINK_AVERAGE_TABLE_SQL, id="upsert"),
        pytest.param(
            ReplaceWindows(), storage.REPLACE_HISTORY_WINDOWS_SQL, id="replace"
        ),
        pytest.param(DailyTotals(), storage.MERGE_SENSOR_TOTALS_SQL, id="totals"),
    ],
)
def test_loads_apply_exactly_once_across_reruns_and_crashes(
    spark, tmp_path, awkward_dir, monkeypatch, job, sql
):
    def crash(*_):
        raise OSError("the machine is gone")

    readings = read_table(spark, awkward_dir, "sensor_readings")
    output = str(tmp_path)
    rows_before_crash = collect_rows(
        job.run(readings.filter("unix_micros(arrival_ts) < 0"), output)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="is gone"):
        patch.setattr(Location, "create_text", crash)
        job.run(readings, output)
    assert_rows_equal(job.result(Store(spark, output)), rows_before_crash)
    assert_matches_sql(job.run(readings, output), sql, awkward_dir)


def test_rejects_out_of_order_load(spark, tmp_path):
    UpsertMeans().run(
        make_df(spark, "sensor_readings", make_on_time_readings((1_800, 1, [1.0]))),
        str(tmp_path),
    )
    with pytest.raises(ValueError, match="after a later one"):
        UpsertMeans().run(
            make_df(spark, "sensor_readings", make_on_time_readings((0, 1, [1.0]))),
            str(tmp_path),
        )


def test_applied_loads_are_tracked_in_table_instead_of_commit_state(spark, tmp_path):
    readings = make_on_time_readings(
        (0, 1, [1.0, 2.0]), (1_799, 2, [1.0]), (7_200, 1, [1.0])
    )
    DailyTotals().run(make_df(spark, "sensor_readings", readings), str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert_rows_equal(store.read("loads"), [(0, 3), (7_200 * SECOND, 1)])
    assert store.state == {"last_load_s": 7_200}


def test_rejects_existing_output_without_loads_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(lambda: store.state.update(job="another"))
    with pytest.raises(ValueError, match="count twice"):
        DailyTotals().run(
            make_df(spark, "sensor_readings", make_on_time_readings((0, 1, [1.0]))),
            str(tmp_path),
        )


def test_defers_incomplete_load_and_rejects_new_rows_in_applied_load(spark, tmp_path):
    def run_load(n_readings, until=None):
        readings = make_on_time_readings(
            *((second, 1, [1.0]) for second in (0, 1_800, 1_900, 2_000))
        )
        input_df = make_df(spark, "sensor_readings", readings[:n_readings])
        return (
            DailyTotals()
            .run(input_df, str(tmp_path), until)
            .select("n_speeds", "n_loads")
        )

    assert_rows_equal(run_load(2, until="1970-01-01T00:31:00Z"), [(1, 1)])
    assert_rows_equal(run_load(3), [(3, 2)])
    with pytest.raises(ValueError, match="grew after"):
        run_load(4)


def test_load_logs_partitions_by_date_and_quarantines_malformed_lines(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output = tmp_path / "output"
    log_dir.mkdir()
    (log_dir / "a.log").write_text(
        f"{make_sensor_line(0, 'Süd', 1, -2)}\r\nnoise\n{make_sensor_line(-1, 7)}",
        "utf-8",
    )
    for _ in range(2):
        readings = load_logs(spark, str(log_dir), str(output))
    assert_rows_equal(
        readings.drop("event_date"), [(0, "Süd", [1.0, -2.0]), (-1_000_000, "7", [])]
    )
    assert (output / "readings/event_date=1969-12-31").is_dir()
    quarantine = Store(spark, str(output)).read("quarantine")
    assert_rows_equal(
        quarantine.select("line_text", "reason"), [("noise", "too_short")]
    )


def test_strict_load_is_atomic_per_file_and_idempotent(spark, tmp_path):
    well_formed_lines = [
        (0, "a", make_sensor_line(0, 1, 5)),
        (1, "a", make_sensor_line(0, 1, -5)),
        (2, "b", make_sensor_line(0, 2, 5)),
    ]

    def run_load(lines):
        status_df = load_whole_files(
            make_df(spark, "sensor_lines", lines), str(tmp_path)
        )
        return status_df, Store(spark, str(tmp_path)).read("readings").select("line_id")

    status_df, loaded_df = run_load([*well_formed_lines, (3, "b", None), (4, "b", "")])
    assert_rows_equal(status_df, [("a", 2, 0, None, True, 1), ("b", 3, 2, 3, False, 0)])
    assert_rows_equal(loaded_df, [(0,)])
    status_df, loaded_df = run_load(well_formed_lines)
    assert_rows_equal(
        status_df, [("a", 2, 0, None, True, 1), ("b", 1, 0, None, True, 1)]
    )
    assert_rows_equal(loaded_df, [(0,), (2,)])


@pytest.mark.parametrize("load", [load_lines, load_whole_files])
def test_load_does_not_cache_input(spark, tmp_path, monkeypatch, load):
    lines = make_df(
        spark, "sensor_lines", [(0, "a", make_sensor_line(0, 1, 5)), (1, "b", "noise")]
    )
    monkeypatch.setattr(
        type(lines), "persist", lambda _: pytest.fail("the input was cached")
    )
    load(lines, str(tmp_path))
    assert Store(spark, str(tmp_path)).read("readings").count() == 1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_report_lines_contain_unrounded_means(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report = storage.sink_report(spark, data_dir)
    sql = f"""WITH {event_means_sql(30)}
        SELECT 'sensor' AS kind, * FROM means
        UNION ALL SELECT 'route', window_start, NULL, avg(avg_speed) FROM means GROUP BY ALL"""
    assert_matches_sql(report.drop("line"), sql, data_dir)
    for kind, start_us, sensor_id, mean, line in collect_rows(report):
        if kind == "sensor":
            assert float(line.removeprefix(f"Average for {sensor_id}: ")) == mean
        else:
            time_str, mean_str = re.fullmatch(
                r"Time: ([\dT:-]{19}Z), Average: (.+)", line
            ).groups()
            assert (epoch_us(time_str), float(mean_str)) == (start_us, mean)


def test_rerun_overwrites_report(spark, tmp_path):
    for speed in (10.0, 20.5):
        events = filter_usable_events(make_df(spark, "speed_events", [(1, 0, speed)]))
        write_report(compute_sensor_means(events), str(tmp_path))
    assert_rows_equal(
        spark.read.text(str(tmp_path / "report")),
        [
            ("Average for 1: 20.5", "sensor"),
            ("Time: 1970-01-01T00:00:00Z, Average: 20.5", "route"),
        ],
    )


def test_publish_distributes_encoded_readings_across_both_partitions(spark, sample_dir):
    records = jobs.publish_readings_job(spark, sample_dir)
    lines = collect_rows(cleaning.encode_readings(spark, sample_dir))
    expected = [(seq, "Sensoren", "SpeedSensor", line) for seq, line in lines]
    assert_rows_equal(records.drop("partition_no"), expected)
    partition_counts = dict(records.groupBy("partition_no").count().collect())
    assert (
        partition_counts.keys() == {0, 1}
        and 0.4 < partition_counts[0] / len(lines) < 0.6
    )


def test_publish_records_outcomes_and_feeds_topic_jobs(spark, tmp_path):
    readings = [
        (0, 0, 1, [2.0], 0),
        (1, None, 1, [], 0),
        (2, 0, 1, [None], 0),
        (3, 0, 1, None, 0),
    ]
    topic_dir, output, means_dir, checkpoint_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    publish_readings(make_df(spark, "sensor_readings", readings), topic_dir, output)
    store = Store(spark, output)
    assert_rows_equal(
        store.read("outcomes").drop("partition_no"), [("Sensoren", 1, 0, 0)]
    )
    expected_reasons = [(1, "no_time"), (2, "null_speed"), (3, "no_speeds")]
    assert_rows_equal(
        store.read("quarantine").select("seq", "reason"), expected_reasons
    )
    assert_rows_equal(
        ArrivalMeanJob()
        .run(spark, topic_dir, means_dir, checkpoint_dir)
        .select("avg_mps"),
        [(2.0,)],
    )


def test_send_failure_fails_job(spark, tmp_path):
    (tmp_path / "file").touch()
    readings = make_df(spark, "sensor_readings", make_on_time_readings((0, 1, [2.0])))
    with pytest.raises(Py4JJavaError):
        publish_readings(
            readings, str(tmp_path / "file/topic"), str(tmp_path / "output")
        )
    assert Store(spark, str(tmp_path / "output")).tables == []
