from datetime import date, datetime, timedelta, timezone
from hashlib import md5

import pytest

from tests.support import at, event, facts, collect_tuples
from tollbook.functions import utc
from tollbook.functions.keys import event_key


@pytest.mark.parametrize(
    ("zone", "ansi"),
    [("UTC", "true"), ("America/New_York", "false"), ("Pacific/Kiritimati", "false")],
)
def test_event_key_is_independent_of_session_time_zone_and_ansi_mode(
    spark, configure, zone, ansi
):
    configure({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    hash_inputs = {
        event(
            42, "2024-03-05 08:00:00.120", plan=7, charge="-.5"
        ): "42_2024-03-05 08:00:00.12+00_VOICE_7_-0.50000000",
        event(
            -1, "2023-11-05 05:30", "通話 ", charge="0"
        ): "-1_2023-11-05 05:30:00+00_通話 _10_0.00000000",
        event(
            -1, "2023-11-05 06:30", "", charge="1e-8"
        ): "-1_2023-11-05 06:30:00+00__10_0.00000001",
        event(
            1, "1969-12-31 23:59:59.999999"
        ): "1_1969-12-31 23:59:59.999999+00_VOICE_10_1.00000000",
    }
    keys = collect_tuples(facts(spark, *hash_inputs).repartition(1).select(event_key()))
    assert sorted(keys) == sorted(
        (md5(text.encode()).hexdigest(),) for text in hash_inputs.values()
    )


def test_event_key_requires_all_key_columns_and_ignores_others(spark):
    null_key_events = [
        event(**{name: None})
        for name in ("customer", "time", "service", "plan", "charge")
    ]
    assert set(collect_tuples(facts(spark, *null_key_events).select(event_key()))) == {
        (None,)
    }
    same_key_df = facts(
        spark, event(), event(duration=None, month="other", billing_flag_one=1)
    )
    assert len(set(collect_tuples(same_key_df.select(event_key())))) == 1


def test_date_and_month_are_derived_in_utc(spark):
    times = [
        "1969-12-31 23:59:59.999999",
        "2024-03-01 00:00",
        "9999-12-30 23:59:59.999999",
    ]
    dates_df = facts(spark, *(event(time=time) for time in times)).select(
        utc.date_of().alias("date"), utc.month_of().alias("month")
    )
    assert collect_tuples(dates_df) == [
        (date.fromisoformat(time[:10]), time[:7]) for time in times
    ]


@pytest.mark.parametrize(
    ("moment", "months", "expected"),
    [
        (at("2024-08-31 12:00"), 6, "2024-02-29 12:00"),
        (at("2023-08-31 12:00"), 6, "2023-02-28 12:00"),
        (at("2024-01-15 01:02:03"), 13, "2022-12-15 01:02:03"),
        (datetime(2024, 3, 31), 0, "2024-03-31"),
        (
            datetime(2024, 4, 1, 1, tzinfo=timezone(timedelta(hours=2))),
            1,
            "2024-02-29 23:00",
        ),
    ],
)
def test_months_before_preserves_time_and_clamps_to_month_end(moment, months, expected):
    assert utc.months_before(moment, months) == at(expected)
