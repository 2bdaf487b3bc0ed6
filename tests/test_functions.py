import hashlib
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from tests.support import utc_timestamp, rows
from tillcraft.functions import (
    dates,
    events,
    hashing,
    holidays,
    numbers,
    subjects,
    text,
)


def evaluate(spark, schema, inputs, *expressions):
    """Evaluate the column expressions on each input row and return the results in input order."""
    inputs = [
        (n, *(row if isinstance(row, tuple) else [row])) for n, row in enumerate(inputs)
    ]
    aliased_columns = [
        expression.alias(f"value_{n}") for n, expression in enumerate(expressions)
    ]
    results = rows(
        spark.createDataFrame(inputs, f"n int, {schema}").select("n", *aliased_columns)
    )
    return [result[1] if len(expressions) == 1 else result[1:] for result in results]


def test_rounded_ratio_is_exact(spark):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, Decimal(rng.randint(1, 999)))
        for _ in range(300)
    ]
    cases += [
        (Decimal("499999999.99"), Decimal(10**11)),
        (Decimal(1), Decimal(8)),
        (Decimal(1), Decimal(-8)),
    ]
    actual = evaluate(
        spark,
        "a decimal(22,2), b decimal(22,2)",
        cases,
        numbers.rounded_ratio(F.col("a"), F.col("b"), 2),
    )
    assert actual == [
        (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in cases
    ]


def test_ratios_are_null_for_zero_denominator_or_null_input(spark):
    a, b = F.col("a"), F.col("b")
    ratios = (
        numbers.ratio(a, b),
        numbers.rounded_percent(a, b),
        numbers.percent_change(a, b),
    )
    assert (
        evaluate(spark, "a int, b int", [(1, 0), (1, None), (None, 1)], *ratios)
        == [(None, None, None)] * 3
    )


def test_ratio_exceeds_is_false_at_threshold(spark):
    cases = [
        tuple(map(Decimal, pair))
        for pair in [("0.28", "0.70"), ("0.29", "0.70"), ("1", "-1"), ("1", "0")]
    ]
    exceeds = numbers.ratio_exceeds(F.col("a"), F.col("b"), Decimal("0.40"))
    assert evaluate(spark, "a decimal(22,2), b decimal(22,2)", cases, exceeds) == [
        False,
        True,
        False,
        None,
    ]


def test_date_conversions_use_given_time_zone(spark):
    timestamps = [
        utc_timestamp("2025-07-01 22:30"),
        utc_timestamp("2025-12-01 22:30"),
        utc_timestamp("1969-12-31 23:59:59"),
    ]
    zone = "Europe/Prague"
    columns = (
        dates.utc_date("t"),
        dates.local_date("t", zone),
        dates.format_with_offset("t", zone),
    )
    assert evaluate(spark, "t timestamp", timestamps, *columns) == [
        (date(2025, 7, 1), date(2025, 7, 2), "2025-07-02 00:30:00+02:00"),
        (date(2025, 12, 1), date(2025, 12, 1), "2025-12-01 23:30:00+01:00"),
        (date(1969, 12, 31), date(1970, 1, 1), "1970-01-01 00:59:59+01:00"),
    ]
    round_trip = dates.local_to_timestamp(
        dates.local_date("t", zone), dates.local_second_of_day("t", zone), zone
    )
    assert evaluate(spark, "t timestamp", timestamps, round_trip) == timestamps


def test_period_bounds_are_inclusive(spark):
    day = date(2025, 1, 2)
    before = date(2025, 1, 1)
    after = date(2025, 1, 3)
    periods = [
        (day, day),
        (before, None),
        (None, after),
        (after, None),
        (before, before),
    ]
    contains_day = numbers.holds(
        dates.period_contains(F.col("a"), F.col("b"), F.lit(day))
    )
    assert evaluate(spark, "a date, b date", periods, contains_day) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert evaluate(
        spark, "a date", [before, after, None], dates.age_days(F.col("a"), F.lit(day))
    ) == [1, 0, None]


@pytest.mark.parametrize(
    ("period", "first", "last"),
    [
        ("last_month", date(2024, 2, 1), date(2024, 2, 29)),
        ("last_12_months", date(2023, 3, 1), date(2024, 2, 29)),
        ("this_quarter", date(2024, 1, 1), date(2024, 3, 31)),
        ("this_year", date(2024, 1, 1), date(2024, 12, 31)),
    ],
)
def test_relative_periods(spark, period, first, last):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2022-01-01', DATE '2025-12-31')) AS day"
    )
    in_period_df = days_df.where(
        dates.in_relative_period(F.col("day"), period, date(2024, 3, 1))
    )
    assert rows(in_period_df.agg(F.min("day"), F.max("day"))) == [(first, last)]


def test_weeks_start_on_tuesday(spark):
    days = [date(2024, 12, 31), date(2025, 1, 6), date(2025, 1, 7)]
    assert evaluate(spark, "d date", days, dates.period_start(F.col("d"), "week")) == [
        days[0],
        days[0],
        days[2],
    ]


def test_easter_sunday_matches_dateutil(spark):
    years = list(range(1583, 4100))
    assert evaluate(spark, "y int", years, holidays.easter_sunday(F.col("y"))) == [
        easter(year) for year in years
    ]


@pytest.mark.parametrize(
    ("country", "year", "expected"),
    [
        (
            "cz",
            2025,
            "01-01 04-18 04-21 05-01 05-08 07-05 07-06 09-28 10-28 11-17 12-24 12-25 12-26",
        ),
        (
            "us",
            2025,
            "01-01 01-20 02-17 05-26 06-19 07-04 09-01 10-13 11-11 11-27 12-25",
        ),
        (
            "us",
            2027,
            "01-01 01-18 02-15 05-31 06-18 06-19 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25 12-31",
        ),
    ],
)
def test_public_holidays(spark, country, year, expected):
    days_df = spark.sql(
        f"SELECT explode(sequence(DATE '{year}-01-01', DATE '{year}-12-31')) AS day"
    )
    holiday_rows = rows(days_df.where(holidays.HOLIDAY_RULES[country](F.col("day"))))
    assert " ".join(f"{day:%m-%d}" for (day,) in holiday_rows) == expected


def test_digest_modulo_matches_big_integer_arithmetic(spark):
    cases = [(key, n) for key in ("1", "žába", "") for n in (1, 7, 46_656, 2**31 - 1)]
    remainder = hashing.digest_modulo(
        hashing.salted_digest(F.col("key"), "salt"), F.col("m")
    )
    expected = [
        int(hashlib.sha256(f"{key}:salt".encode()).hexdigest(), 16) % n
        for key, n in cases
    ]
    assert evaluate(spark, "key string, m int", cases, remainder) == expected


def test_hash_samples_match_sampling_rate_and_are_nested(spark):
    in_10_pct = hashing.in_sample(10, "salt", "id")
    in_50_pct = hashing.in_sample(50, "salt", "id")
    counts = (
        spark.range(20_000)
        .agg(
            F.count_if(in_10_pct),
            F.count_if(in_50_pct),
            F.count_if(in_10_pct & ~in_50_pct),
        )
        .first()
    )
    assert (
        abs(counts[0] - 2_000) < 200
        and abs(counts[1] - 10_000) < 300
        and counts[2] == 0
    )


def test_subject_keys_require_canonical_format(spark):
    texts = [
        '{"line_id":7}',
        '{"line_id":-7}',
        '{"line_id": 7}',
        '{"line_id":07}',
        '{"line_id":7}\n',
        '{"id":7}',
        None,
    ]
    assert (
        evaluate(spark, "subject string", texts, subjects.subject_key("line_id"))
        == [7, -7] + [None] * 5
    )
    assert evaluate(
        spark, "k bigint", [2**40], subjects.build_subject_key({"line_id": "k"})
    ) == [f'{{"line_id":{2**40}}}']


def test_event_time_parses_only_valid_timestamps(spark):
    valid = [
        "2025-10-01 12:00:00+02",
        "2025-10-01 15:30:00+05:30",
        "2025-10-01 09:00:00-01",
    ]
    # Synthetic timestamps, deliberately malformed.
    invalid = [
        "2025-10-01 10:00:00",
        "2025-10-01T10:00:00+00",
        "2025-02-30 10:00:00+01",
        "2025-10-01 24:00:00+01",
    ]
    invalid += [
        "2025-10-01 10:00:00 +01",
        "2025-10-01 10:00:00+0100",
        "2025-10-01 10:00:00+01\n",
        "soon",
        "",
        None,
    ]
    expected = [utc_timestamp("2025-10-01 10:00")] * len(valid) + [None] * len(invalid)
    assert (
        evaluate(spark, "event_at string", valid + invalid, events.event_time())
        == expected
    )


def test_event_key_parses_only_valid_payloads(spark):
    valid = ['{"line_id":7}', ' {\n"line_id" :\t7 } ', '{"\\u006cine_id": 7}']
    # Synthetic payloads, deliberately malformed.
    invalid = [
        '{"line_id":"7"}',
        '{"line_id":7.0}',
        '{"line_id":07}',
        '{"line_id":7,"line_id":7}',
        '{"line_id":7} x',
    ]
    invalid += [
        '{"order_number":7}',
        '{"LINE_ID":7}',
        f'{{"line_id":{2**63}}}',
        '{"' + "x" * 50_000 + '":7}',
        "[7]",
        None,
    ]
    cases = [("line_received", payload) for payload in valid + invalid] + [
        ("heartbeat", valid[0])
    ]
    expected = [7] * len(valid) + [None] * (len(invalid) + 1)
    assert (
        evaluate(spark, "kind string, payload string", cases, events.event_key())
        == expected
    )


def test_text_filters_and_template_rendering(spark):
    names = ["Saw 10%  ", "saw 10%", "A Saw", None]
    terms = {"prefix": "Saw", "contains": "0%", "equals": "SAW 10%"}
    filters = [
        text.text_matches(F.col("t"), mode, term) for mode, term in terms.items()
    ]
    expected = [
        (True, True, True),
        (False, True, True),
        (False, False, False),
        (None, None, None),
    ]
    assert evaluate(spark, "t string", names, *filters) == expected
    assert evaluate(spark, "t string", ["a", None], text.render("<{t}> {k}%", k=3)) == [
        "<a> 3%",
        "<> 3%",
    ]
