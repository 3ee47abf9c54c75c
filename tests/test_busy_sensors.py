"""Test skew handling: a hot sensor's readings are repartitioned before any task buffers them."""

from functools import partial

import pytest

from roadpace.operators import alerts, trailing
from roadpace.plans.catalog import all_queries, get_reference_sql
from roadpace.session import materialize
from tests.compare import assert_matches_sql
from tests.tables import SECOND, make_on_time_readings, write_table

QUERIES = [
    "stream_speed_drop",
    "speed_drop_alerts",
    "speed_fall_alerts",
    "jam_spread_upstream",
    "alert_report_match",
    "stream_sliding_avg",
    "sliding_sensor_avg",
]


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory) -> str:
    """Write skewed synthetic data in which a jam spreads from a low-volume sensor to a hot one."""
    hot_sensor_readings = [
        (n / 10, 1, [30.0 if n < 600 else 5.0]) for n in range(1_000)
    ]
    tables = {
        "sensor_readings": make_on_time_readings(
            *hot_sensor_readings, (10, 2, [40.0, 1.0])
        ),
        "sensor_sites": [(1, 1, 2, 500, 100), (2, 1, 3, 500, 100)],
        "jam_reports": [(1, 1, 70 * SECOND, 90 * SECOND)],
    }
    data_dir = tmp_path_factory.mktemp("flooded")
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_skewed_rows_are_range_partitioned_without_sorting(
    spark, monkeypatch, capsys, flooded_dir, name
):
    def explain_and_materialize(df, table_name):
        if table_name != "lane-totals":
            df.explain()
        return materialize(df, table_name)

    monkeypatch.setattr(alerts, "Series", partial(trailing.Series, crowded_rows=200))
    monkeypatch.setattr(trailing, "materialize", explain_and_materialize)
    query = all_queries()[name]
    assert_matches_sql(query(spark, flooded_dir), get_reference_sql(query), flooded_dir)
    plans = capsys.readouterr().out
    assert "rangepartitioning" in plans
    assert "Sort" not in plans
