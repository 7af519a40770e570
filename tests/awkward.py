"""Small test tables covering many edge cases. All rows, including malformed ones, are synthetic."""

import random
from datetime import timedelta

from tests.support import parse_timestamp, make_trip
from tripflow.schema import RAW_COLUMNS

ZONES = [
    (1, "North", "Alpha", "Inner"),
    (2, "North", "Beta", "Inner"),
    (3, "South", "Beta", "Outer"),
    (4, "South", "Gamma", None),
    (5, "South", "Unused", "Outer"),
    (6, None, "alpha", "Outer"),
    (7, "North ", "Alpha ", "Inner"),
    (8, "South", None, "Outer"),
    (9, "South", ' Quay, "Old" \\', "Outer"),
    (10, "", "", ""),
    (11, "East", "Caf\N{LATIN SMALL LETTER E WITH ACUTE}", "Outer"),
    (12, "East", "Cafe\N{COMBINING ACUTE ACCENT}", "Outer"),
    (13, "East", "Two\nlines", "Outer"),
    (14, "East", "\N{TAXI} rank", "Outer"),
    (15, "East", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "Outer"),
    (264, "Unknown", "NV", "N/A"),
    (265, "Unknown", "NA", "N/A"),
    (5_000_000_000, "Far", "Omega", "Outer"),
]

_LOCATIONS = [
    1,
    1,
    1,
    1,
    2,
    2,
    3,
    4,
    *range(6, 16),
    264,
    265,
    999,
    -1,
    5_000_000_000,
    None,
]

# Daypart boundaries, both New York DST transitions, and implausible timestamps.
_START_TIMES = [
    "2023-01-01 00:00:00",
    "2023-01-08 05:59:59.999999",
    "2023-01-08 11:59:59",
    "2023-01-31 23:59:59.5",
    "2023-02-01 17:59:59",
    "2023-03-12 01:30:00",
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "1969-12-31 23:40:00.25",
    "2088-02-29 12:00:00",
]
_DURATIONS_SECONDS = [
    -60,
    0,
    0.5,
    1,
    59.9,
    600,
    1800,
    3600,
    3600.9,
    3601,
    10_800,
    10_800.5,
    200_000,
]
_AMOUNTS = [-7.5, -0.005, -0.0, 0.0, 0.004, 1.005, 12.34, 1000.0, 1000.01, 625_000.6]


def _generate_trips(rng, count, months):
    rows = []
    for _ in range(count):
        start = parse_timestamp(rng.choice(_START_TIMES)) + timedelta(
            seconds=rng.choice(_DURATIONS_SECONDS)
        )
        row = make_trip(
            month=rng.choice(months),
            src=rng.choice(_LOCATIONS),
            dst=rng.choice(_LOCATIONS),
            start=start,
            end=start + timedelta(seconds=rng.choice(_DURATIONS_SECONDS)),
            passenger_count=rng.choice([0, 1, 1, 2, 6]),
            trip_distance=rng.choice(
                [-1.0, 0.0, 1.99, 2.0, 7.5, 10.0, 100.0, 100.01, 250.0]
            ),
            payment_type=rng.choice([1, 1, 2, 4]),
            store_and_fwd_flag=rng.choice(["N", "Y", "y", ""]),
            tip_amount=rng.choice([0.0, 1.2, 1.2, 2.675]),
            total_amount=(
                rng.choice(_AMOUNTS) if rng.random() < 0.3 else rng.choice([9.5, 10.0])
            ),
        )
        if rng.random() < 0.3:
            row[rng.choice(RAW_COLUMNS)] = None
        rows.append(row)
    duplicates = [
        row | {"file_month": rng.choice(months)}
        for row in rng.choices(rows, k=count // 10)
    ]
    null_rows = [
        dict.fromkeys(RAW_COLUMNS) | {"file_month": month} for month in months * 2
    ]
    signed_zeros = [make_trip(months[0], extra=0.0), make_trip(months[0], extra=-0.0)]
    refunds = [
        row | {"total_amount": -10.0} for row in rng.choices(rows[:9], k=count // 40)
    ]
    return rows + duplicates + null_rows + signed_zeros + refunds


def _generate_deliveries(rng, trips):
    corrected = [row for row in trips if row["file_month"] == 2 and rng.random() < 0.8]
    for index in range(0, len(corrected), 6):
        corrected[index] = corrected[index] | {
            "tip_amount": 4.0,
            rng.choice(RAW_COLUMNS): None,
        }
    deliveries = [
        (4, corrected + corrected[:5] + _generate_trips(rng, 20, [2])),
        (3, _generate_trips(rng, 60, [9])),
        (2, _generate_trips(rng, 20, [2])),
        (1, _generate_trips(rng, 20, [9])),
        (2, _generate_trips(rng, 10, [10])),
    ]
    return [
        row | {"delivery_no": delivery_no}
        for delivery_no, rows in deliveries
        for row in rows
    ]


_EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1e3",
        "7.0",
        "+7",
        "-.5",
        "5.",
        ".",
        "-",
        "1.2.3",
    ),
    *(
        "\t7",
        "7\n",
        "7d",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        '"7"',
        "2147483648",
        "9" * 25,
        "0" * 25,
    ),
    *(
        "0x1F",
        "2023-02-30 10:00:00",
        "2023-01-01",
        "2023-01-01T10:00:00",
        "2023-01-01 24:00:00",
    ),
    *(
        "2023-1-1 10:00:00",
        "0000-01-01 00:00:00",
        "2023-01-01 10:00:60",
        "2024-02-29 02:30:00",
    ),
]


def _generate_trip_lines(rng):
    headers = {
        ("plain.csv", 1): list(RAW_COLUMNS),
        ("shuffled.csv", 1): [
            f" {name.upper()} " for name in rng.sample(RAW_COLUMNS, 17)
        ],
        ("drifted.csv", 2): [
            "note",
            *RAW_COLUMNS[1:-1],
            "",
            "Trip_Distance",
            "total_amount",
        ],
        ("narrow.csv", 3): ["pulocationid", "dolocationid"],
    }
    lines = [("header_only.csv", 1, "vendorid,extra", 4)]
    for first_line_no, ((file_name, month), header) in zip(
        [1, 1, 40, -3], headers.items()
    ):
        header_line = ",".join(header)
        file_lines = [
            header_line,
            "",
            "   ",
            header_line,
            header_line.swapcase(),
            "total: 9",
        ]
        for row in _generate_trips(rng, 80, [month]):
            values = [row.get(column.strip().lower()) for column in header]
            fields = ["" if value is None else str(value)[:19] for value in values]
            if file_name != "plain.csv" and rng.random() < 0.7:
                fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
            field_count = len(fields) + rng.choice([-1, 0, 0, 0, 0, 0, 1])
            file_lines.append(", ".join([*fields, "x"][:field_count]))
        lines += [
            (file_name, first_line_no + 2 * n, text, month)
            for n, text in enumerate(file_lines)
        ]
    for n, field in enumerate(_EDGE_CASE_FIELDS):
        lines.append(
            (f"junk_{n}.csv", 1, "vendorid,pulocationid,extra,tpep_pickup_datetime", 3)
        )
        lines.append((f"junk_{n}.csv", 2, ",".join([field] * 4), 3))
    return rng.sample(lines, len(lines))


_ZONE_LINES = [
    "77,Header,That,Parses",
    '1,"North","Alpha","Inner"',
    "2,North,Early Beta,Inner",
    '"2","North","Beta ""New""",Inner',
    "2,North,Cut short",
    '+3,"South","Beta",""',
    "4,South,Gamma,",
    '6,," alpha, too\\","Outer"',
    '7,North,Stray "quote,Inner',
    '7,"North"x,Alpha,Inner',
    " 8,South,Padded id,Outer",
    "9,South,One,Too,Many",
    '10,"""","""""",NA',
    "",
    "tbd,South,No id,Outer",
    "9223372036854775808,South,Too large,Outer",
    "999,West,Added,Outer",
    "265,Unknown,NA,N/A",
    f'11,East,"{"long " * 5000}",Outer',
]


def tables():
    """Return rows by table name. Trips skip month 3 and contain only nulls for month 7."""
    rng = random.Random(7)
    trips = _generate_trips(rng, 900, [1, 2, 4, 5]) + [
        dict.fromkeys(RAW_COLUMNS) | {"file_month": 7}
    ]
    return {
        "trips": trips,
        "trip_deliveries": _generate_deliveries(rng, trips),
        "trip_lines": _generate_trip_lines(rng),
        "zones": ZONES,
        "zone_lines": list(enumerate(_ZONE_LINES, 5))[::-1],
    }
