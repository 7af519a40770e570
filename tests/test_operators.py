"""Test operators with hand-computed examples and parameters the named queries do not override."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, parse_timestamp, frame, make_trip
from tripflow.functions import clock, numbers
from tripflow.operators import (
    crowding,
    demand,
    extremes,
    flows,
    leaderboards,
    ranking,
    routes,
    timing,
)
from tripflow.operators.fares import (
    route_fare_outliers,
    trip_profile,
    zone_hourly_earnings,
)
from tripflow.operators.pooling import shareable_rides
from tripflow.operators.prepare import union_months, tag_month

RANKED_ROUTES_SCHEMA = "month int, rank int, src string, dst string, count bigint"


def evaluate(spark, expression, data_type, values):
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_daypart_supports_default_and_custom_hour_ranges(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 23, None]
    expected = (
        ["midnight"] * 2
        + ["morning"] * 2
        + ["afternoon"] * 2
        + ["evening"] * 2
        + [None]
    )
    assert evaluate(spark, clock.daypart(col("value")), "int", hours) == expected
    rush_hour_expr = clock.daypart(col("value"), {"rush": (7, 9)})
    assert evaluate(spark, rush_hour_expr, "int", [6, 7, 9, 10]) == [
        None,
        "rush",
        "rush",
        None,
    ]


def test_middle_volume_tier_bounds_are_inclusive(spark):
    counts = [40_001, 40_000, 20_000, 19_999, None]
    tiers = evaluate(spark, numbers.volume_tier(col("value")), "bigint", counts)
    assert tiers == [1, 2, 2, 3, None]


def test_rounds_to_significant_digits_at_any_magnitude(spark):
    values = [12.34567890987, 9876543210.49, -0.00012345678909, 0.0, None]
    expected = [12.34567891, 9876543210.0, -0.0001234567891, 0.0, None]
    assert (
        evaluate(spark, numbers.round_to_significant_digits("value"), "double", values)
        == expected
    )


def test_cents_rounds_half_away_from_zero(spark):
    amounts = [0.29, 1.005, -1.005, 0.125, 0.004, 1e12, None]
    expected = [29, 101, -101, 13, 0, 10**14, None]
    assert evaluate(spark, numbers.cents("value"), "double", amounts) == expected


def test_route_stats_group_by_zone_name_with_weighted_mean_fare(make_trips, zones):
    trips_df = make_trips(
        [
            make_trip(dst=2, total_amount=10.0),
            make_trip(dst=3, total_amount=40.0),
            make_trip(dst=3, total_amount=-5.0),
            make_trip(dst=3, total_amount=None),
            make_trip(src=999, dst=265, total_amount=30.0),
            make_trip(month=2, total_amount=None),
        ]
    )
    assert_same_rows(
        routes.route_stats(trips_df, zones),
        [
            ("Alpha", "Beta", 4, 1, 15.0),
            (None, "NA", 1, 1, 30.0),
            ("Alpha", "Beta", 1, 2, None),
        ],
    )
    joined_df = routes.join_route_metrics(
        routes.route_counts(trips_df, zones), routes.route_avg_fare(trips_df, zones)
    )
    masked_stats_df = routes.mask_unnamed_route_fares(
        routes.route_stats(trips_df, zones)
    )
    assert_same_rows(joined_df, masked_stats_df.select(*joined_df.columns))


def test_top_routes_filters_unknown_routes_before_ranking(spark):
    counts = [
        (1, "NV", "NV", 99),
        (1, "a", None, 50),
        (1, "b", "a", 7),
        (1, "a", "b", 7),
    ]
    counts_df = frame(spark, counts, "month int, src string, dst string, count bigint")
    assert_same_rows(routes.top_routes(counts_df, k=1), [(1, 1, "a", "b", 7)])


@pytest.mark.parametrize("k", [1, 3, 25])
def test_longest_trips_match_top_k_of_full_sort(make_trips, zones, k):
    miles = [*map(float, range(20)), 19.0, 17.0, None, -1.0]
    result_df = extremes.longest_trips(
        make_trips([make_trip(trip_distance=m) for m in miles]), zones, k
    )
    expected = [*sorted((m for m in miles if m is not None), reverse=True), None][:k]
    assert [row.max_distance for row in result_df.orderBy("rank").collect()] == expected


def test_months_union_by_column_name_and_sort_by_volume(spark):
    january_df = tag_month(
        frame(spark, [("a", 1), (None, 5), ("b", 5)], "z string, count int"), 1
    )
    february_df = tag_month(frame(spark, [(9, "a")], "count int, z string"), 2)
    rows = ranking.sort_by_volume(union_months(february_df, january_df)).collect()
    assert [(row.z, row.position) for row in rows] == [
        ("b", 1),
        (None, 2),
        ("a", 3),
        ("a", 1),
    ]


def test_flow_diagram_of_three_routes(spark):
    ranked_routes = [
        (1, 1, "c", "a", 50_000),
        (1, 2, "b", "a", 30_000),
        (1, 3, "a", "b", 10),
    ]
    routes_df = frame(spark, ranked_routes, RANKED_ROUTES_SCHEMA)
    assert_same_rows(
        flows.vertex_index(routes_df), [(1, "c", 0), (1, "a", 1), (1, "b", 2)]
    )
    assert_same_rows(
        flows.vertex_tier(routes_df), [(1, "c", None), (1, "a", 2), (1, "b", 3)]
    )
    assert_same_rows(
        flows.wide_flow_matrix(routes_df, rows="dst"),
        [
            (1, "a", 0, [0, 30_000, 50_000]),
            (1, "b", 1, [10, 0, 0]),
            (1, "c", 2, [0, 0, 0]),
        ],
    )
    transposed_df = flows.flow_matrix(routes_df).select(
        "col_index", "row_index", "src", "dst", "count"
    )
    assert_same_rows(
        flows.flow_matrix(routes_df, rows="src").drop("month"), transposed_df
    )


def test_trip_profile_uses_sample_variance(make_trips):
    fares = [(1, 600_000.0), (1, 500_000.0), (2, 5.0)]
    trips_df = make_trips(
        [
            make_trip(payment_type=payment_type, total_amount=fare)
            for payment_type, fare in fares
        ]
    )
    profile_df = trip_profile(trips_df, "payment_type").select(
        "payment_type", "avg_fare", "var_fare"
    )
    assert_same_rows(profile_df, [(1, 550_000.0, 5e9), (2, 5.0, None)])


def test_unusual_demand_flags_day_without_trips(make_trips, zones):
    mondays = [
        parse_timestamp("2023-01-02 08:00") + timedelta(weeks=week) for week in range(9)
    ]
    trips_df = make_trips(
        [make_trip(start=day) for day in mondays if day != mondays[4]] * 30
    )
    result_df = demand.unusual_demand_days(trips_df, zones).filter("unusual")
    assert_same_rows(result_df, [("North", mondays[4].date(), 0, 30.0, 8, True)])


def test_unusual_demand_flags_drop_on_last_day_of_single_month(make_trips, zones):
    days = [
        parse_timestamp("2023-01-01 08:00") + timedelta(days=day) for day in range(31)
    ]
    outlier_timestamp = parse_timestamp("2003-01-01 08:00")
    trips_df = make_trips(
        [make_trip(start=day) for day in [*days[:-1] * 30, days[-1], outlier_timestamp]]
    )
    demand_by_date = {
        row.pu_date: row[2:]
        for row in demand.unusual_demand_days(trips_df, zones).collect()
    }
    assert demand_by_date.pop(days[-1].date()) == (1, 30.0, 4, True)
    assert demand_by_date.pop(outlier_timestamp.date()) == (1, None, 0, None)
    assert [is_unusual for *_, is_unusual in demand_by_date.values()] == [False] * 30


def test_demand_baseline_includes_days_without_pickups(make_trips, zones):
    mondays = [
        parse_timestamp("2023-01-02 08:00") + timedelta(weeks=week) for week in range(5)
    ]
    rows = [
        *(make_trip(start=day) for day in mondays),
        *[make_trip(src=None, start=mondays[0])] * 2,
    ]
    result_df = demand.unusual_demand_days(make_trips(rows), zones).filter(
        "pu_borough IS NULL"
    )
    assert_same_rows(result_df.select("pickups", "usual"), [(2, 0.0)] + [(0, 0.0)] * 28)


def test_hourly_earnings_rank_small_sample_zones_last(make_trips, zones):
    trips_df = make_trips([*[make_trip()] * 20, make_trip(src=2, total_amount=50.0)])
    assert_same_rows(
        zone_hourly_earnings(trips_df, zones).drop("daypart"),
        [("Alpha", 20, 60.0, 9.0, False, 1), ("Beta", 1, 300.0, 9.0, True, 2)],
    )


def test_fare_outliers_treat_cents_overflow_as_null(make_trips):
    trips_df = make_trips(
        [
            *[make_trip()] * 20,
            make_trip(total_amount=1e17),
            make_trip(total_amount=99.0),
        ]
    )
    assert [row.fare_cents for row in route_fare_outliers(trips_df).collect()] == [9900]


def test_shareable_rides_match_across_midnight_with_inclusive_time_limit(
    make_trips, zones
):
    def make_ride(offset_seconds, passenger_count):
        start = parse_timestamp("2023-01-02 00:00") + timedelta(seconds=offset_seconds)
        return make_trip(
            start=start,
            end=start + timedelta(minutes=9),
            passenger_count=passenger_count,
        )

    rows = [
        make_ride(-100, 1),
        make_ride(-100, 1),
        make_ride(200, 3),
        make_ride(200.000001, 1),
        make_ride(0, 4),
        make_ride(0, 2),
    ]
    assert_same_rows(
        shareable_rides(make_trips(rows), zones),
        [(1, 2, "evening", 1, 1, 2), (1, 2, "midnight", 4, 3, 6)],
    )


@pytest.mark.parametrize("crowd", [0, 10, 50_000], ids=["all", "one_minute", "none"])
def test_shareable_rides_ignore_duplicates_and_nulls_at_any_skew_threshold(
    make_trips, zones, monkeypatch, crowd
):
    monkeypatch.setattr(crowding, "_ROWS_PER_MINUTE", crowd)
    valid_rows = [
        make_trip(),
        make_trip(passenger_count=3),
        make_trip(end="2023-01-02 08:10:00.000001"),
    ]
    valid_rows.append(make_trip(start="2023-01-02 07:59", passenger_count=2))
    rows_with_nulls = [
        make_trip(src=None),
        make_trip(dst=None),
        make_trip(end=None),
        make_trip(passenger_count=None),
    ]
    rows = (
        valid_rows * 3
        + rows_with_nulls
        + [make_trip(2, total_amount=-10.0)]
        + [make_trip(start=None)] * 20
    )
    assert_same_rows(
        shareable_rides(make_trips(rows), zones),
        [(1, 2, "morning", 4, 4, 3 + 2 + 3 + 2)],
    )
    assert_same_rows(shareable_rides(make_trips([]), zones), [])


def test_slice_pickups_filters_by_month_and_daypart(make_trips, zones):
    trips_df = make_trips(
        [
            make_trip(1),
            make_trip(2),
            make_trip(2),
            make_trip(2, start="2023-02-01 20:00"),
        ]
    )
    result_df = leaderboards.slice_pickups(
        demand.pickups_by_daypart(trips_df, zones), 2, "morning"
    )
    assert_same_rows(result_df, [("morning", "Alpha", 2, 2)])


def test_next_pickup_wait_matches_across_time_bucket_boundaries(make_trips):
    dropoffs = [
        parse_timestamp("2023-01-01") + timedelta(seconds=step / 2)
        for step in range(60)
    ]
    rows = []
    for location_id, dropoff in enumerate(dropoffs):
        for id_offset, wait_seconds in ((0, 2.999999), (100, 3)):
            rows.append(make_trip(src=None, dst=location_id + id_offset, end=dropoff))
            for pickup in (dropoff, dropoff + timedelta(seconds=wait_seconds)):
                rows.append(
                    make_trip(src=location_id + id_offset, dst=None, start=pickup)
                )
    expected = [(location_id, "midnight", 1, 1, 2.0) for location_id in range(60)]
    expected += [
        (location_id + 100, "midnight", 1, 0, None) for location_id in range(60)
    ]
    assert_same_rows(
        timing.next_pickup_wait(make_trips(rows), limit_seconds=2), expected
    )


@pytest.mark.parametrize("crowd", [0, 200, 50_000], ids=["all", "one_minute", "none"])
def test_next_pickup_wait_counts_duplicates_and_skips_nulls_at_any_skew_threshold(
    make_trips, monkeypatch, crowd
):
    monkeypatch.setattr(crowding, "_ROWS_PER_MINUTE", crowd)
    timestamps = [
        parse_timestamp("1969-12-31 23:59") + timedelta(seconds=second)
        for second in range(180)
    ]
    rows = [
        make_trip(src=1, dst=1, start=ts, end=ts)
        for ts in timestamps + timestamps[60:120] * 2
    ]
    rows += [
        make_trip(src=None, dst=None),
        make_trip(start=None),
        *[make_trip(start=None, end=None)] * 300,
    ]
    assert_same_rows(
        timing.next_pickup_wait(make_trips(rows), limit_seconds=2),
        [
            (1, "evening", 60, 60, 1.0),
            (1, "midnight", 240, 239, 1.0),
            (2, "morning", 1, 0, None),
        ],
    )
    assert_same_rows(timing.next_pickup_wait(make_trips([])), [])
