"""A small edge-case dataset with many ties, boundary values, nulls, skewed keys and malformed records.

All data, including the e-mail addresses and the corrupted lines, is synthetic.
"""

import random
from datetime import date, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import at
from tollbook.sources.dataset import TABLE_SCHEMAS

SKEWED_CUSTOMER_ID = 7
CUSTOMERS = [-3, 0, *range(1, 40), 2**31 - 1]
PLANS = [-1, 10, 10, 10, 11, 12, 13]
SERVICES = (
    ["VOICE"] * 6
    + ["DATA"] * 3
    + ["SMS"] * 2
    + ["voice", "SMS ", "A,B", 'Q"Q', "通話", "📞" * 50, "Ａ", "a\\", ""]
)
CHARGES = [
    "0",
    "0.5",
    "0.5",
    "0.5",
    "-0.5",
    "0.005",
    "-0.005",
    "0.00000001",
    "3.14159265",
    "40",
]
DURATIONS = [
    None,
    0.0,
    -0.0,
    -4.0,
    0.25,
    1.0,
    1.0,
    2.0,
    59.5,
    60.0,
    1800.0,
    86400.0,
    604800.0,
    604800.5,
]
RARE_DURATIONS = [1e9, 1e9 + 1, float("nan"), float("inf")]
BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "1969-12-31 23:59:59",
        "2023-12-31 23:30",
        "2024-02-29 12:00",
        "2024-03-10 05:30",
        "2024-05-31 12:00",
        "2024-06-15 00:00",
        "2024-07-01 00:00",
        "2024-07-31 12:00",
        "2024-08-01 00:00",
        "2024-08-30 12:00",
        "2024-08-31 12:00",
        "2024-11-03 04:00",
    )
]
TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0, 2, 60, 1800, 3600, 3 * 3600)
] + [timedelta(d) for d in (1, 7, 14, 30)]

# Field index -> values that must fail parsing.
BAD_FIELDS = {
    0: ["1.0", "2147483648", "１２", " ", "", "\N{BYTE ORDER MARK}7", "7\t"],
    1: [
        "2024",
        "2024-02-30 10:00:00",
        "2024-03-01T24:00:00",
        "infinity",
        '""',
        "2024-03-01 10:00:00.1234567",
    ],
    2: ["x" * 51, ""],
    4: ["Y", "1e0"],
    6: ["1d", "NaN", "1e999", "0x10", "."],
    7: ["NaN", "10000000000", "9999999999.999999995", '"0,35"', "", "1\r"],
    8: ["2024-03-01"],
}


def write(folder, tables):
    """Write a dataset as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed=5):
    rng = random.Random(seed)
    existing_events = list(
        {
            (*row[:4], row[7]): row for row in (_random_event(rng) for _ in range(5200))
        }.values()
    )
    existing_events.append(
        (
            1,
            at("2024-04-04"),
            "BULK",
            10,
            0,
            0,
            1.0,
            Decimal("9999999999.99999999"),
            "2024-04",
        )
    )
    incoming_events = [_random_event(rng) for _ in range(400)] + existing_events[:100]
    files, lines = _generate_deliveries(
        rng, [row for row in incoming_events if row[2] and row[6] in DURATIONS]
    )
    tables = {
        "usage_facts": existing_events,
        "usage_staged": _generate_staged_rows(rng, incoming_events),
        "usage_files": files,
        "usage_lines": lines,
        **_generate_plan_catalog(rng),
        **_customers(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"usage_corrections": _generate_corrections(rng, lines)}


def _generate_corrections(rng, lines):
    events = [
        row
        for row in (_random_event(rng) for _ in range(8))
        if row[2] and row[6] in DURATIONS
    ]
    line_keys = [line[:2] for line in lines if line[0] in (2, 11, 13)] + [
        (None, 2),
        (13, None),
        (777, 2),
    ]

    def random_correction_text():
        valid_line = ",".join(
            _format_csv_fields(rng, _maybe_change_duration(rng, rng.choice(events)))
        )
        return rng.choice(["", rng.choice(lines)[2], valid_line, valid_line])

    rows = [
        (correction_id, *rng.choice(line_keys), random_correction_text())
        for correction_id in range(2 * len(line_keys))
    ]
    return rows + rows[::3]


def _random_timestamp(rng):
    if rng.random() < 0.3:
        return at("2024-05-01") + timedelta(minutes=rng.randrange(120 * 1440))
    jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 0, 1, 120_000]))
    return (
        rng.choice(BASE_TIMESTAMPS)
        + rng.choice([-1, 1]) * rng.choice(TIME_OFFSETS)
        + jitter
    )


def _maybe_null(rng, value, null_probability=0.15):
    return None if rng.random() < null_probability else value


def _random_event(rng):
    event_time = _random_timestamp(rng)
    return (
        SKEWED_CUSTOMER_ID if rng.random() < 0.5 else rng.choice(CUSTOMERS),
        event_time,
        rng.choice(SERVICES),
        rng.choice(PLANS),
        _maybe_null(rng, rng.randrange(2)),
        _maybe_null(rng, rng.randrange(2)),
        rng.choice(RARE_DURATIONS if rng.random() < 0.01 else DURATIONS),
        Decimal(rng.choice(CHARGES)),
        rng.choice(
            [f"{event_time:%Y-%m}"] * 6 + [None, "", "2024-13", "2024-01", "202401 "]
        ),
    )


def _maybe_change_duration(rng, row):
    return (*row[:6], rng.choice(DURATIONS), *row[7:]) if rng.random() < 0.3 else row


def _generate_staged_rows(rng, events):
    rows = []
    for row_id in rng.sample(range(-(10**12), 10**12), 1500):
        batch_id = rng.choice([-2, 1, 2, 3, 3, 3, 5, 8, 10**10])
        values = list(
            _maybe_change_duration(
                rng, events[0] if rng.random() < 0.33 else rng.choice(events)
            )
        )
        if batch_id in (2, 8) and rng.random() < 0.4:
            values[rng.choice([0, 1, 2, 3, 7])] = None
        if rng.random() < 0.02:
            values[rng.choice([2, 8])] = "too long " * 6
        received_at = (
            at("2024-08-31 12:00")
            if batch_id > 3
            else at("2024-08-01") - rng.choice(TIME_OFFSETS)
        )
        rows.append((row_id, batch_id, received_at, *values))
    return rows


def _format_csv_fields(rng, row):
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 120, -210, -30])))
    event_time = (
        row[1]
        .astimezone(tz)
        .isoformat(rng.choice("T "))
        .replace("+00:00", rng.choice(["Z", "", "+00", " "]))
    )
    charge = rng.choice([f"{row[7]:f}", f" {row[7]:+.10f}", f"{row[7] * 100:f}e-2"])
    fields = [
        rng.choice([f"{row[0]}", f" {row[0]:+013d} "]),
        event_time,
        *row[2:7],
        charge,
        row[8],
    ]
    fields = ["" if value is None else str(value) for value in fields]
    return [
        (
            '"' + f.replace('"', '""') + '"'
            if rng.random() < 0.1 or {",", '"'} & set(f)
            else f
        )
        for f in fields
    ]


def _generate_deliveries(rng, events):
    def make_valid_lines(count):
        return [
            ",".join(
                _format_csv_fields(rng, _maybe_change_duration(rng, rng.choice(events)))
            )
            for _ in range(count)
        ]

    def make_invalid_line(field_index, bad_value):
        fields = _format_csv_fields(rng, rng.choice(events))
        return ",".join([*fields[:field_index], bad_value, *fields[field_index + 1 :]])

    malformed_lines = [
        "",
        " ",
        "a,b",
        '1,"open',
        '1,x"y,3,4,5,6,7,8,9',
        "," * 9,
        '"a""b",' * 5000,
        "one\rline",
    ]
    weekly_lines = make_valid_lines(150)
    deliveries = [
        (-5, "2024-03-01", weekly_lines),
        (
            2,
            "2024-08-28 23:00",
            make_valid_lines(5) + malformed_lines + make_valid_lines(150),
        ),
        # The cutoffs for these three runs all fall on 29 February, but not in run order.
        (3, "2024-08-29 13:00", make_valid_lines(150)),
        (4, "2024-08-30 01:00", weekly_lines + make_valid_lines(150)),
        (1, "2024-08-31 12:00", make_valid_lines(250)),
        (10, "2024-08-31 12:00", weekly_lines),
        (11, "2024-05-01", make_valid_lines(4) + [""] + make_valid_lines(20)),
        (12, "2024-06-01", ['"broken'] + weekly_lines[:20] + make_valid_lines(19)),
        (
            13,
            "2025-01-01",
            make_valid_lines(9)
            + [
                make_invalid_line(i, value)
                for i, values in BAD_FIELDS.items()
                for value in values
            ],
        ),
        (
            14,
            "2024-07-01",
            ["\N{BYTE ORDER MARK}1,2024-07-01 00:00:00,SMS,10,,,,1,"]
            + make_valid_lines(3),
        ),
        (15, "2024-12-15", []),
        (16, None, []),
        (17, None, make_valid_lines(10)),
        (100, "2024-12-20", weekly_lines[:75]),
    ]
    files = [
        (file_id, f"usage {file_id % 7}.csv", received_at and at(received_at))
        for file_id, received_at, _ in deliveries
    ]
    orphan_delivery = (99, None, make_valid_lines(10))
    lines = [
        (file_id, 3 * n - 4, line)
        for file_id, _, file_lines in (*deliveries, orphan_delivery)
        for n, line in enumerate(file_lines)
    ]
    return files, lines


def _generate_plan_catalog(rng):
    plans = [
        (10, "Basic", "home", Decimal("1.005"), 3600),
        (11, "Basic", None, Decimal("2"), 0),
        (12, "Open", "Home", None, None),
        (20, "Twin", "work", Decimal("1.5"), 60),
        (21, "Twin", "work", Decimal("1.5"), 60),
    ]
    tariffs = [
        (
            plan,
            service,
            start,
            _maybe_null(rng, Decimal(rng.choice(["0", "0.5"])), 0.05),
            Decimal(rng.randrange(3)) / 10**8,
        )
        for plan in (10, 11, 12, 13)
        for service in ("VOICE", "DATA", "SMS")
        for start in rng.sample(BASE_TIMESTAMPS[1:], 3)
    ]
    identical_tariffs = [
        (plan, service, BASE_TIMESTAMPS[-2], Decimal("0.11"), Decimal("0.00000003"))
        for plan in (20, 21)
        for service in ("VOICE", "DATA", "SMS")
    ]
    return {"rate_plans": plans, "plan_tariffs": tariffs + identical_tariffs}


def _customers(rng):
    def random_segment_and_region():
        return _maybe_null(rng, rng.choice(["youth", "Youth", "work "])), _maybe_null(
            rng, rng.choice(["North", "South"])
        )

    def random_customer_id():
        return rng.choice([SKEWED_CUSTOMER_ID, 5000, *rng.sample(CUSTOMERS, 4)])

    customer_ids = [*CUSTOMERS[:-6], *range(100, 180)]
    # A chain of depth 40, a cycle with descendants, a self-reference and a dangling parent reference.
    parents = {n: n - 1 for n in range(101, 140)} | {
        100: 7,
        1: 2,
        2: 3,
        3: 1,
        4: 3,
        5: 4,
        6: 6,
        8: 9999,
        7: None,
    }
    subscribers = []
    for n in customer_ids:
        email = rng.choice(
            [
                None,
                "",
                "  ",
                "É@x.example",
                "é@x.example",
                "payer-61",
                f"own{n}@x.example",
            ]
        )
        payer = rng.choice([None, " ", "HUB", "hub", f"own-{n}", f"own-{n}"])
        if n >= 120:
            email = rng.choice([f"link{n // 2}@x.example", f" LINK{n // 2}@X.example "])
            payer = f"payer-{(n + 1) // 2}"
        limit = _maybe_null(rng, Decimal(rng.choice(["0", "0.5", "3", "45", "-1"])))
        parent = parents.get(n, _maybe_null(rng, rng.choice(customer_ids), 0.3))
        subscribers.append(
            (
                n,
                parent,
                *random_segment_and_region(),
                _maybe_null(rng, date(2020, 1, 1 + n % 28)),
                limit,
                email,
                payer,
            )
        )

    updates = [
        (
            n,
            random_customer_id(),
            _maybe_null(rng, _random_timestamp(rng), 0.05),
            rng.random() < 0.2,
            *random_segment_and_region(),
        )
        for n in range(600)
    ]
    contacts = [
        (
            rng.randrange(5),
            _maybe_null(rng, random_customer_id()),
            _maybe_null(rng, _random_timestamp(rng)),
            "sms",
        )
        for _ in range(150)
    ]
    requests = [
        (
            n,
            _maybe_null(rng, random_customer_id()),
            request_type,
            _random_timestamp(rng),
            _maybe_null(rng, _random_timestamp(rng), 0.3),
            _maybe_null(rng, _random_timestamp(rng), 0.3),
            None,
        )
        for n, request_type in enumerate(["ITEMISE", "ITEMISE", "ERASE", "erase"] * 10)
    ]
    return {
        "subscribers": subscribers,
        "subscriber_updates": updates + updates[:50],
        "campaign_contacts": [*contacts, *contacts[:20], (9, None, None, None)],
        "customer_requests": requests,
    }
