from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, run_sql, make_trip
from tripflow.models.duration import predict_durations
from tripflow.models.forecast import pickup_demand_forecast
from tripflow.models.regression import fare_regression
from tripflow.plans import models as queries
from tripflow.plans.shared_sql import ENRICHED_TRIPS


def test_forecast_actuals_and_baseline_match_sql(spark, sample_dir):
    expected_sql = f"""
        WITH pickups AS (
            SELECT pulocationid AS src_id, tpep_pickup_datetime::DATE AS pu_date, daypart,
                   count(*) AS n
            FROM {ENRICHED_TRIPS} WHERE pulocationid IS NOT NULL GROUP BY ALL),
        history AS (
            SELECT src_id, daypart, sum(n) / 90 AS baseline FROM pickups
            WHERE pu_date BETWEEN '2023-01-01' AND '2023-03-31' GROUP BY ALL),
        days AS (
            SELECT src_id, DATE '2023-04-01' + unnest(range(28))::INT AS pu_date
            FROM (SELECT DISTINCT src_id FROM history))
        SELECT src_id, pu_date, daypart, coalesce(n, 0), coalesce(baseline, 0)
        FROM (SELECT *, unnest(['midnight', 'morning', 'afternoon', 'evening']) AS daypart
              FROM days)
        LEFT JOIN pickups USING (src_id, pu_date, daypart)
        LEFT JOIN history USING (src_id, daypart)"""
    result_df = queries.pickup_demand_forecast(spark, sample_dir)
    assert_same_rows(result_df.drop("forecast"), run_sql(expected_sql, sample_dir))


@pytest.mark.parametrize("tables, allowed", [("sample_dir", 1.1), ("large_dir", 0.9)])
def test_forecast_holdout_error_is_within_allowed_ratio_of_baseline(
    spark, request, tables, allowed
):
    result_df = queries.pickup_demand_forecast(spark, request.getfixturevalue(tables))
    error_exprs = (
        F.sum((col(name) - col("actual")) ** 2) for name in ("forecast", "baseline")
    )
    forecast_error, baseline_error, min_forecast = result_df.agg(
        *error_exprs, F.min("forecast")
    ).first()
    assert forecast_error <= allowed * baseline_error
    assert min_forecast >= 0


def test_forecast_learns_weekly_seasonality_without_data_leakage(make_trips):
    mondays = [datetime(2023, 1, 2, 8) + timedelta(weeks=week) for week in range(13)]
    history_rows = [make_trip(start=monday) for monday in mondays * 20] + [
        make_trip(start=None),
        make_trip(src=None),
    ]
    future_rows = [
        make_trip(start="2023-04-01 00:00"),
        make_trip(src=77, start="2023-04-04 09:00"),
    ] * 50
    forecast_without_future, forecast_with_future = (
        pickup_demand_forecast(make_trips(rows), date(2023, 4, 1))
        .drop("actual")
        .collect()
        for rows in (history_rows, history_rows + future_rows)
    )
    assert sorted(forecast_without_future) == sorted(forecast_with_future)
    morning_forecasts = {
        row.pu_date: row.forecast
        for row in forecast_without_future
        if row.daypart == "morning"
    }
    assert morning_forecasts[date(2023, 4, 3)] == pytest.approx(20, abs=1)
    assert morning_forecasts[date(2023, 4, 4)] < 1


def test_fare_regression_recovers_coefficients_from_training_months_only(make_trips):
    def make_priced_trip(month, miles, minutes, surcharge=0.0):
        start = datetime(2023, 3, 12, 1, 50)
        total = 3 + 2.5 * miles + 0.4 * minutes + surcharge
        end = start + timedelta(minutes=minutes)
        return make_trip(
            month, start=start, end=end, trip_distance=miles, total_amount=total
        )

    train_rows = [
        make_priced_trip(1, 1.0, 5.005),
        make_priced_trip(1, 2.0, 30),
        make_priced_trip(2, 9.0, 20),
        make_priced_trip(2, 4.0, 180),
    ]
    holdout_rows = [
        make_priced_trip(3, 1.0, 10, surcharge=7),
        make_priced_trip(3, 5.0, 10, surcharge=-1),
    ]
    invalid_rows = [
        make_priced_trip(4, 1.0, 181),
        make_priced_trip(4, 0.0, 5),
        make_trip(4, end=None),
    ]
    result_df = fare_regression(make_trips(train_rows + holdout_rows + invalid_rows))
    coefficients = (3.0, 2.5, 0.4)
    assert_same_rows(
        result_df,
        [
            (1, "train", 2, *coefficients, 0.0, 0.0),
            (2, "train", 2, *coefficients, 0.0, 0.0),
            (3, "test", 2, *coefficients, 5.0, 4.0),
        ],
    )


@pytest.mark.parametrize(
    ("tables", "bound"), [("sample_dir", 0.75), ("large_dir", 0.6)]
)
def test_duration_model_outperforms_average_pace_baseline_on_holdout(
    spark, request, tables, bound
):
    data_dir = request.getfixturevalue(tables)
    holdout_sql = """
        WITH usable AS (
            SELECT *, epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 6e7 AS took
            FROM trips
            WHERE trip_distance > 0 AND trip_distance <= 100 AND took > 0 AND took <= 180)
        SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, took, trip_distance
            * (SELECT sum(took) / sum(trip_distance) FROM usable WHERE file_month < 4)
        FROM usable WHERE file_month = 4"""
    result = queries.trip_duration_model(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("predicted"), run_sql(holdout_sql, data_dir))
    actual, baseline, predicted = (column.to_numpy() for column in result.columns[4:])
    assert abs(predicted - actual).mean() <= bound * abs(baseline - actual).mean()


def test_duration_model_excludes_holdout_trips_from_training(make_trips):
    def get_predictions(*rows):
        return [row.predicted for row in predict_durations(make_trips(rows)).collect()]

    slow_holdout_trip = make_trip(2, src=None, dst=-777, end="2023-01-02 10:00")
    assert get_predictions(
        make_trip(1), make_trip(1), slow_holdout_trip
    ) == pytest.approx([10])
    assert get_predictions(slow_holdout_trip) == [None]
