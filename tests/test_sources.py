"""Reader and writer tests against files on disk. The malformed lines are synthetic."""

import gzip
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from tests.support import assert_same_rows, parse_timestamp, read_csv_lines, frame
from tripflow.sources.lines import read_lines
from tripflow.sources.reports import read_report, write_by_month, write_report
from tripflow.sources.trip_files import read_trips
from tripflow.sources.zone_files import read_zones

COUNTS_SCHEMA = "pu_zone string, month int, count bigint"


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    set_conf("spark.sql.files.openCostInBytes", "1")
    text = "".join(f"{number}\r\n" for number in range(1, 601))
    (tmp_path / "split.csv").write_text(text, encoding="utf-8-sig", newline="")
    (tmp_path / "with space.csv").write_text("1\n2\n3")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len(set(lines)) == 600 + 3 + 600
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_read_trips_maps_columns_by_each_file_header(spark, tmp_path):
    files = {
        "a.csv": "PULocationID,Total_Amount\n1, .5\n\nPULocationID,Total_Amount\n",
        "b.csv": " total_amount ,note,pulocationid\n7,hi,2\nNaN,,7.0\n3\n",
        "c.csv": "tpep_pickup_datetime\n2023-03-12 02:30:00\n2023-02-30 10:00:00",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    paths = {1: [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"], 202302: f"{tmp_path}/c*"}
    columns = [
        "file_month",
        "line_no",
        "pulocationid",
        "total_amount",
        "tpep_pickup_datetime",
    ]
    assert_same_rows(
        read_trips(spark, paths, numbered=True).select(*columns),
        [
            (1, 2, 1, 0.5, None),
            (1, 2, 2, 7.0, None),
            (1, 3, None, None, None),
            (1, 4, None, 3.0, None),
            (202302, 2, None, None, parse_timestamp("2023-03-12 02:30")),
            (202302, 3, None, None, None),
        ],
    )


def test_read_trips_parses_quoted_files_in_place_and_logs_unknown_headers(
    spark, tmp_path, caplog
):
    quoted_lines = [
        '"note, long","PULocationID", "Total_Amount" ,store_and_fwd_flag',
        '"late, ""resent""","1"," 2.5 ","say ""Y"", or not"',
        'a 5" tip,2,"",N',
        '"never closed,3,4',
    ]
    (tmp_path / "all 100% [é].csv").write_text(
        "\r\n".join(quoted_lines), encoding="utf-8-sig"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'"pulocationid"\n"4"'))
    (tmp_path / "weather.csv").write_text("day,rain\n1,0")
    (tmp_path / "empty.csv").touch()
    trips = read_trips(spark, {1: str(tmp_path)})
    assert_same_rows(
        trips.select("pulocationid", "total_amount", "store_and_fwd_flag"),
        [(1, 2.5, 'say "Y", or not'), (2, None, "N"), (3, 4.0, None), (4, None, None)],
    )
    assert "weather.csv: its header names no trip column" in caplog.text
    assert any(path.endswith("packed.csv.gz") for path in trips.inputFiles())


def test_read_zones_preserves_text_and_keeps_last_valid_row_per_id(spark, tmp_path):
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,"North","Old name","Inner"',
        '2,,"Quay, ""East""\\",""',
        "1,Unknown,NA,N/A",
        '1,"Cut short"',
    ]
    (tmp_path / "zone lookup.csv").write_text("\n".join(lines))
    assert_same_rows(
        read_zones(spark, f"{tmp_path}/zone lookup.csv"),
        [(1, "Unknown", "NA", "N/A"), (2, None, 'Quay, "East"\\', None)],
    )


def test_read_zones_rejects_file_without_valid_rows(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("id;borough;zone;service\n1;North;Alpha;Inner")
    with pytest.raises(ValueError, match="has no line"):
        read_zones(spark, f"{tmp_path}/zones.csv")


_NAMES = st.none() | st.text(' ,"\\\n\r\t#NA\N{TAXI}', max_size=6)
_NUMBERS = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(st.tuples(_NAMES, _NUMBERS, _NAMES), min_size=40, max_size=60))
@example(
    rows=[
        ("NA", 0.1, "null"),
        ("", None, None),
        (None, None, None),
        (" a ", 1e-300, "\\N"),
    ]
)
def test_report_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("report") / "saved")
    report_schema = "src string, fare double, dst string"
    write_report(frame(spark, rows, report_schema), path)
    assert Counter(read_report(spark, path, report_schema).collect()) == Counter(rows)


def test_single_column_report_preserves_null_row(spark, tmp_path):
    report = frame(spark, [("b",), (None,), ("a",)], "zone string")
    write_report(report, f"{tmp_path}/zones", order=["zone"], single_file=True)
    assert read_csv_lines(tmp_path / "zones") == ["zone", '""', "a", "b"]
    assert_same_rows(read_report(spark, f"{tmp_path}/zones", "zone string"), report)


@pytest.mark.parametrize(
    "text",
    [
        "pu_zone,count,month\na,1,2",
        "pu_zone,month\na,1",
        "pu_zone,month,count\na,1,many",
    ],
)
def test_read_report_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "report.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_report(spark, f"{tmp_path}/report.csv", COUNTS_SCHEMA).collect()


def test_write_by_month_sorts_partitions_and_supports_partition_overwrite(
    spark, tmp_path
):
    path = f"{tmp_path}/counts"
    write_by_month(
        frame(spark, [("a", 1, 5), ("b", 1, 2), ("c", 2, 9)], COUNTS_SCHEMA),
        path,
        ["count"],
    )
    assert read_csv_lines(f"{path}/file_month=1") == [
        "pu_zone,month,count",
        "b,1,2",
        "a,1,5",
    ]
    correction = frame(spark, [("d", 2, 1)], COUNTS_SCHEMA)
    write_by_month(correction, path, mode="overwrite", keep_other_months=True)
    assert_same_rows(
        read_report(spark, path, COUNTS_SCHEMA), [("a", 1, 5), ("b", 1, 2), ("d", 2, 1)]
    )
