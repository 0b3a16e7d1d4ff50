import csv
import io
import itertools
import math
import random
import re
from contextlib import suppress
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridspark.functions import csv_text, numbers, stamps
from tests.awkward import INVALID_TIMESTAMPS
from tests.rows import create_dataframe


def evaluate_expression(spark, expression, inputs, data_type):
    df = create_dataframe(spark, [(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_padded_and_unpadded_timestamps_parse_identically(spark):
    inputs = ["2024/01/02 03:04:05", "2024/1/2 3:4:5"]
    parsed = evaluate_expression(
        spark, stamps.parse_timestamp("value"), inputs, "string"
    )
    assert parsed == [datetime(2024, 1, 2, 3, 4, 5)] * 2


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        *INVALID_TIMESTAMPS,
        "2024/01/30 08:00:00\n",
        "0000/01/01 00:00:00",
        "2024/01/30T08:00:00",
    ]
    assert set(
        evaluate_expression(spark, stamps.parse_timestamp("value"), inputs, "string")
    ) == {None}


def test_parse_timestamp_matches_python_on_mutated_inputs(spark):
    def parse_in_python(text):
        match = re.fullmatch(
            r"(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
        )
        with suppress(ValueError):
            return match and datetime(*map(int, match.groups()))

    def mutate_one_char(strings):
        return {
            s[:i] + c + s[i + 1 :]
            for s in strings
            for i in range(19)
            for c in "09/-: T.Z+\t"
        }

    inputs = sorted(mutate_one_char(mutate_one_char(["2004/02/29 21:05:00"])))
    assert evaluate_expression(
        spark, stamps.parse_timestamp("value"), inputs, "string"
    ) == [*map(parse_in_python, inputs)]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    ts = stamps.parse_timestamp("value")
    timestamps = F.array(
        ts, stamps.floor_timestamp(ts, 1800), stamps.ceil_timestamp(ts, 1800)
    )
    assert evaluate_expression(
        spark, timestamps, ["2024/10/06 02:10:00"], "string"
    ) == [[datetime(2024, 10, 6, 2, minute) for minute in (10, 0, 30)]]


def test_floor_and_ceil_handle_pre_epoch_timestamps(spark):
    ts = datetime(1969, 12, 31, 23, 40)
    rounded = F.array(
        stamps.floor_timestamp(F.col("value"), 1800),
        stamps.ceil_timestamp(F.col("value"), 1800),
    )
    assert evaluate_expression(spark, rounded, [ts], "timestamp_ntz") == [
        [datetime(1969, 12, 31, 23, 30), datetime(1970, 1, 1)]
    ]


def test_format_iso_matches_python(spark):
    timestamps = [
        datetime(2024, 10, 6, 2, 30, 7, micros) for micros in (0, 1, 120000, 999999)
    ]
    formatted = evaluate_expression(
        spark, stamps.format_iso(F.col("value")), timestamps, "timestamp_ntz"
    )
    assert formatted == [ts.isoformat() for ts in timestamps]


def test_rounding_uses_binary_floating_point_value(spark):
    inputs = [1.005, 0.125, -0.125, 0.375, 1e308, None]
    half_away = evaluate_expression(
        spark, numbers.round_half_away(F.col("value")), inputs, "double"
    )
    half_even = evaluate_expression(
        spark, numbers.round_half_even(F.col("value")), inputs, "double"
    )
    assert half_away == [1.0, 0.13, -0.13, 0.38, 1e308, None]
    assert half_even == [1.0, 0.12, -0.12, 0.38, 1e308, None]


def test_rounding_never_returns_negative_zero(spark):
    (rounded,) = evaluate_expression(
        spark, numbers.round_half_even(F.col("value")), [-0.001], "double"
    )
    assert math.copysign(1, rounded) == 1


def test_exact_sum_matches_decimal_arithmetic_regardless_of_partitioning(spark):
    rng = random.Random(1)
    pairs = [
        tuple(round(rng.uniform(-1000, 15000), 5) for _ in "ab") for _ in range(2000)
    ]
    decimals = [(Decimal(str(a)), Decimal(str(b))) for a, b in pairs]
    expected = (
        float(sum(a for a, _ in decimals)),
        float(sum(a * b for a, b in decimals)),
    )
    sums = [numbers.exact_sum(F.col("a")), numbers.exact_sum(F.col("a"), F.col("b"))]
    for num_partitions in (1, 7):
        df = create_dataframe(spark, pairs, "a double, b double").repartition(
            num_partitions
        )
        assert tuple(df.agg(*sums).first()) == expected


def test_exact_sum_of_products_preserves_ten_decimal_places(spark):
    sum_of_squares = numbers.exact_sum(F.col("value"), F.col("value"))
    assert evaluate_expression(
        spark, sum_of_squares, [0.00001, -1.00001], "double"
    ) == [1.0000200002]


def test_exact_sum_handles_extreme_values(spark):
    total = numbers.exact_sum(F.col("value"))
    assert evaluate_expression(spark, total, [1e300, 1.5, -1e300], "double") == [1.5]


@pytest.mark.parametrize("large", [1e17, 3e28, 1e300])
def test_large_values_cancel_exactly_in_any_order(spark, large):
    orderings = enumerate(itertools.permutations([large, 1000000001.00001, -large]))
    df = create_dataframe(
        spark,
        [(n, v) for n, ordering in orderings for v in ordering],
        "n int, v double",
    )
    sums = [numbers.exact_sum(F.col("v")), numbers.exact_sum(F.col("v"), F.lit(1200.0))]
    actual = {
        tuple(row[1:]) for row in df.coalesce(1).groupBy("n").agg(*sums).collect()
    }
    assert actual == {(1000000001.00001, 1200000001200.012)}


def test_exact_sum_stays_exact_beyond_double_integer_precision(spark):
    sum_of_products = numbers.exact_sum(F.col("value"), F.abs("value"))
    assert evaluate_expression(
        spark, sum_of_products, [999_999_999.0, 3.0, -999_999_999.0], "double"
    ) == [9]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('ab ,"é', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(300)
    ]
    records.append(['"' * 50_000, "," * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_expression(
            spark, csv_text.split_fields(F.col("value")), lines, "string"
        )
        == records
    )


def test_field_count_ignores_quoted_commas(spark):
    bodies = ['A,B\n1,"2,3"', "A,B\n1\n\n1,2\r\n", "A,B\n1,2\n1,2,", 'A,B\n"1"",",2,3']
    has_extra_fields = csv_text.has_line_wider_than(F.col("value"), F.lit(2))
    assert evaluate_expression(spark, has_extra_fields, bodies, "string") == [
        False,
        False,
        True,
        True,
    ]


def test_parse_finite_number_accepts_only_finite_decimals(spark):
    valid = {"12": 12.0, " -0.5 ": -0.5, "+.5e1": 5.0, "7.": 7.0}
    invalid = [
        "",
        "N/A",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "2f",
        "0x1p3",
        "1,000",
        None,
    ]
    parsed = evaluate_expression(
        spark,
        csv_text.parse_finite_number(F.col("value")),
        [*valid, *invalid],
        "string",
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]
