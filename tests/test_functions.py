import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import RUN_TS, create_df, collect_rows, utc
from tillhouse.functions import contacts, money, stamps, times

LINE_SCHEMA = "number int, amount decimal(18,4), price decimal(18,4), quantity int"


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"number int, value {data_type}", enumerate(values))
    return [result for _, result in collect_rows(df, "number", function(col("value")))]


def compute_discounts(spark, lines, **options):
    df = create_df(
        spark, LINE_SCHEMA, [(index, *line) for index, line in enumerate(lines)]
    )
    discount_col = money.discount(df.amount, df.price, df.quantity, **options)
    return [value for _, value in collect_rows(df, "number", discount_col)]


def round_half_up(value, scale):
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_iso_timestamps_are_parsed_as_instants(spark):
    iso_strings = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00Z",
        "2024-03-09T21:00:00.000-05:30",
    ]
    assert (
        apply_column_function(spark, times.iso_instant, iso_strings)
        == [utc("2024-03-10T02:30")] * 3
    )


def test_invalid_timestamps_are_parsed_as_null(spark):
    invalid = [
        None,
        "",
        "2024-03-10",
        "2024-03-10 02:30:00",
        " 2024-03-10T02:30:00",
        "now",
    ]
    invalid += ["2023-02-29T00:00:00", "2024-03-10T24:00:00", "2024-03-10T02:30:60"]
    invalid += ["2024-3-1T2:3:0"]
    invalid += [
        f"2024-03-10T02:30:00{suffix}"
        for suffix in ("z", "+0100", "+01", "UTC", ".", "Z\n")
    ]
    invalid += [
        "0000-01-01T00:00:00Z",
        "2024-03-10T02:30:00+01:60",
        "2024-03-10T02:30:00.1234567",
    ]
    assert apply_column_function(spark, times.iso_instant, invalid) == [None] * len(
        invalid
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.utc_wall_time, datetime(1969, 12, 31, 23, 59, 59, 500_000)),
        (times.utc_text, "1969-12-31T23:59:59"),
        (times.utc_date, date(1969, 12, 31)),
        (times.utc_month, date(1969, 12, 1)),
        (times.utc_hour, utc("1969-12-31T23:00")),
        (stamps.batch_name, "19691231_235959.ndjson"),
    ],
)
def test_timestamps_are_truncated_and_formatted_in_utc(spark, function, expected):
    timestamps = [utc("1969-12-31T23:59:59.5"), None]
    assert apply_column_function(spark, function, timestamps, "timestamp") == [
        expected,
        None,
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2025, 1, 1))


def test_spark_and_python_batch_names_match(spark):
    assert apply_column_function(spark, stamps.batch_name, [RUN_TS], "timestamp") == [
        stamps.format_batch_name(RUN_TS)
    ]


def test_metadata_columns_get_a_new_batch_id_per_call(spark):
    df = spark.range(100, numPartitions=4)
    first, second = (
        collect_rows(df.select(stamps.build_metadata_columns(lit(RUN_TS))).distinct())
        for _ in "12"
    )
    assert len(first) == len(second) == 1
    assert first[0][0] == second[0][0] == "2025-03-01T12:00:00+00:00"
    assert first[0][1] != second[0][1]


def test_discounts_match_exact_arithmetic_across_magnitudes(spark):
    rng = random.Random(1)
    lines = []
    for _ in range(3000):
        price = (
            rng.choice([-1, 1, 1]) * rng.randrange(1, 10 ** rng.randrange(1, 14)) * 20
        )
        quantity = rng.choice([1, 1000, rng.randrange(1, 2000)])
        rounding_boundary = price * quantity * rng.randrange(-19999, 39999, 2) // 20000
        amount = rounding_boundary + rng.choice([-1, 0, 1])
        lines.append((Decimal(amount).scaleb(-4), Decimal(price).scaleb(-4), quantity))
    lines.append(
        (Decimal("99999999999999.9999"), Decimal("99999999999999.9999"), 2**31 - 1)
    )
    lines.append((Decimal("-9999999999.9998"), Decimal("0.0001"), 1))
    expected = [
        round_half_up(1 - Fraction(a) / Fraction(p) / q, 4) for a, p, q in lines
    ]
    assert compute_discounts(spark, lines) == expected


def test_undefined_discounts_are_null_and_strict_mode_rejects_zero_price(spark):
    one, zero = Decimal(1), Decimal(0)
    lines = [
        (None, one, 1),
        (one, None, 1),
        (one, one, None),
        (one, one, 0),
        (one, zero, -1),
    ]
    assert compute_discounts(spark, lines, strict=True) == [None] * 5
    overflow_line = (Decimal(10**13), Decimal("0.0001"), 1)
    assert compute_discounts(spark, [(one, zero, 1), overflow_line]) == [None, None]
    with pytest.raises(PySparkException, match="list price of 0"):
        compute_discounts(spark, [(one, zero, 1)], strict=True)


def test_mean_avoids_double_rounding_for_large_counts(spark):
    cases = [
        (Decimal("0.0001"), 20_000),
        (Decimal("-0.0001"), 20_000),
        (Decimal("0.1001"), 3),
    ]
    cases += [
        (Decimal(5000), 10**12 + 1),
        (Decimal(5000), 10**12 - 1),
        (Decimal(10**14), 3),
    ]
    df = create_df(spark, "total decimal(28,4), lines bigint", [*cases, (None, 0)])
    expected = {(total, n): round_half_up(Fraction(total) / n, 8) for total, n in cases}
    result = collect_rows(df, "*", money.mean_from_totals(df.total, df.lines))
    assert {(total, n): mean for total, n, mean in result} == {
        **expected,
        (None, 0): None,
    }


def test_email_format_validation(spark):
    # Synthetic addresses.
    valid = [
        "a@b.example",
        "  A+x@b.c.example ",
        "é@ü.example",
        "a@" + "b." * 20_000 + "example",
    ]
    invalid = [
        None,
        "",
        "a@b",
        "@b.c",
        "a@@b.c",
        "a@b..c",
        "a@b.c.",
        "a b@c.d",
        "\ta@b.c",
        "a@b.c\n",
    ]
    assert (
        apply_column_function(spark, contacts.is_email, valid + invalid)
        == [True] * 4 + [False] * 10
    )
