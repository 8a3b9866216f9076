"""Forecast scores, revisions and trends, with rows written by hand."""

import datetime as dt

from ledgerline.plans import forecasts

DAY = dt.date(2026, 6, 20)
COLUMNS = "snapshot_id string, location string, captured_at timestamp, target_date date, feels_high double, t_high double, precip_prob double, precip_in double, wind_max double"


def at(hour):
    return dt.datetime(2026, 6, 1, hour)


def snapshots(spark, rows):
    """(id, location, hour, days after DAY, rain in percent): each percent costs 0.15."""
    return spark.createDataFrame([(i, loc, at(h), DAY + dt.timedelta(d), 76.0, None, rain, None, None) for i, loc, h, d, rain in rows], COLUMNS)


def test_unknown_values_cost_nothing(spark):
    rows = [("a", "x", at(1), DAY, None, None, None, None, None), ("b", "x", at(1), DAY, None, 86.0, 10.0, 0.5, 20.0), ("c", "x", at(1), DAY, 66.0, 0.0, 0.0, 0.0, 15.0)]
    scores = forecasts.scored_forecasts(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.snapshot_id: round(r.score, 9) for r in scores} == {"a": 100.0, "b": 100 - 4 - 1.5 - 4 - 2, "c": 96.0}


def test_revisions_compare_with_the_capture_just_before(spark):
    table = snapshots(spark, [
        ("a1", "x", 1, 0, 0.0), ("a2", "x", 2, 0, 40.0), ("a3", "x", 2, 0, 20.0),  # written again: 97 stands, exactly 3 lower
        ("a4", "x", 3, 1, 0.0),  # lacks the day
        ("a5", "x", 4, 0, 90.0), ("a6", "x", 4, 1, 60.0), ("b1", "y", 4, 0, 90.0), ("a7", "x", 5, 1, 0.0),
    ])
    got = [tuple(r) for r in forecasts.forecast_revisions(table).orderBy("captured_at").collect()]
    day = DAY + dt.timedelta(1)
    assert got == [("x", at(4), day, at(3), 91.0, 100.0, -9.0, "worse"), ("x", at(5), day, at(4), 100.0, 91.0, 9.0, "better")]


def test_trends_end_at_the_newest_capture(spark):
    rain = {"run": [0, 90, 60, 30, 0], "flat end": [90, 60, 30, 30], "short": [0, 0, 30], "turned": [90, 60, 30, 90], "worse": [0, 30, 60], "one": [5]}
    table = snapshots(spark, [(f"{name}{h}", name, h, 0, float(r)) for name, values in rain.items() for h, r in enumerate(values, 1)])
    got = sorted(tuple(r) for r in forecasts.forecast_trends(table).collect())
    assert got == [("run", DAY, "better", 4, at(2), at(5), 86.5, 100.0), ("worse", DAY, "worse", 3, at(1), at(3), 100.0, 91.0)]
