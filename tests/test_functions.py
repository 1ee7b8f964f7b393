"""Test column expressions against plain Python on synthetic and deliberately malformed input."""

import math
import random
import re
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import Column

from trastienda.functions import amounts, dates, labels, parsing, text
from trastienda.operators.frames import create_local_dataframe


@pytest.fixture
def applied(spark) -> Callable[..., list]:
    def apply(
        function: Callable[[str], Column], inputs: list, data_type: str = "string"
    ) -> list:
        # Force a shuffle so that Spark evaluates the expression through code generation.
        df = create_local_dataframe(
            spark, enumerate(inputs), f"n int, value {data_type}"
        ).repartition(2)
        return [
            result for _, result in sorted(df.select("n", function("value")).collect())
        ]

    return apply


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_clean_text_matches_python_strip(applied):
    inputs = all_texts("a~é🛒 \t \u3000\x1f\x00\u200b", 3)
    expected = [value.strip() if value else None for value in [None, *inputs]]
    assert applied(text.clean_text, [None, *inputs]) == expected


def test_title_case_matches_python_title(applied):
    inputs = ["costa-rica o'neil MEXICO a1b perú", "4b", "ÉL", ""]
    assert applied(text.title_case, [None, *inputs]) == [None, *map(str.title, inputs)]


def test_pseudonym_hashes_decimal_id(applied):
    (digest,) = applied(text.pseudonym, [0], "bigint")
    assert digest.startswith("5feceb66ffc86f38") and len(digest) == 64


def test_parse_number_accepts_only_finite_decimal_literals(applied):
    def reference_parse(value: str) -> float:
        is_decimal = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(), re.ASCII
        )
        return float(value) if is_decimal and math.isfinite(float(value)) else 0.0

    inputs = all_texts("019.-+ed, ", 4) + [
        "0x1p3",
        "1e999",
        "NaN",
        "Infinity",
        "1_0",
        "٣",
        "1 2",
    ]
    assert applied(parsing.parse_number, [None, *inputs]) == [
        0.0,
        *map(reference_parse, inputs),
    ]


def test_parse_quantity_clamps_negatives_to_zero(applied):
    assert applied(parsing.parse_quantity, ["-3", " 2.5 ", "s/d"]) == [0, 2.5, 0]


def test_parse_day_accepts_only_valid_yyyy_mm_dd_dates(applied):
    def reference_parse(value: str) -> date | None:
        match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", value.strip(), re.ASCII)
        try:
            return match and date(*map(int, match.groups()))
        except ValueError:
            return None

    def mutate(day: str) -> set[str]:
        return {
            day[:i] + replacement + day[i + 1 :]
            for i in range(11)
            for replacement in ["", *"3-+ T/ "]
        }

    inputs = sorted(
        {
            double_edit
            for single_edit in mutate("2024-02-29")
            for double_edit in mutate(single_edit)
        }
    )
    inputs += [
        "2025-02-29",
        "20250107",
        "02025-1-01",
        " 2025-01-07\n",
        "2025-01-07 10:00",
    ]
    assert applied(parsing.parse_day, inputs) == list(map(reference_parse, inputs))


def test_parse_hour_requires_well_formed_time(applied):
    inputs = [
        "00:00:00",
        " 23:59:59\t",
        "24:00:00",
        "9:30:00",
        "10:60:00",
        "10:00",
        None,
    ]
    assert applied(parsing.parse_hour, inputs) == [0, 23, None, None, None, None, None]


def test_parse_flag_is_true_unless_explicitly_false(applied):
    assert applied(parsing.parse_flag, ["False", " fAlSe ", "0"]) == [False] * 3
    assert applied(parsing.parse_flag, ["True", "no", "0.0", "", None]) == [True] * 5


def test_recode_returns_default_for_unknown_codes_and_null(applied):
    recoded = applied(
        lambda name: labels.recode(name, {"a": "A"}, "?"), ["a", "A", None]
    )
    assert recoded == ["A", "?", "?"]


def test_arithmetic_and_sums_match_python_decimal(spark):
    rng = random.Random(3)
    triples = [
        [Decimal(rng.randint(-9_999, 99_999)) / 1000 for _ in "abc"]
        for _ in range(5_000)
    ]
    triples.append([Decimal(3), Decimal("0.1"), Decimal("0.3")])
    df = create_local_dataframe(
        spark, [map(float, row) for row in triples], "a double, b double, c double"
    )
    net_df = df.select(
        amounts.exact_subtract(amounts.exact_multiply("a", "b"), "c").alias("net")
    )
    expected = [a * b - c for a, b, c in triples]
    assert [row.net for row in net_df.collect()] == list(map(float, expected))
    for partitions in (1, 7):
        (total,) = net_df.repartition(partitions).agg(amounts.exact_sum("net")).first()
        assert total == float(sum(expected))


@pytest.mark.parametrize("amount", [1.25e-9, 1 / 3, 4e22])
def test_high_precision_and_large_amounts_are_not_truncated(spark, amount):
    df = create_local_dataframe(spark, [(amount,)] * 4, "a double")
    (total,) = df.agg(amounts.exact_sum(amounts.exact_multiply("a", 2))).first()
    assert total == pytest.approx(8 * amount, rel=1e-14, abs=0)


def test_to_cents_rounds_half_up(applied):
    assert applied(amounts.to_cents, [1.005, 2.675, 0.004], "double") == [
        1.01,
        2.68,
        0.0,
    ]


def test_time_bucket_ignores_daylight_saving_time(applied):
    timestamps = [datetime(2024, 9, 7, 22, 59) + timedelta(hours=n) for n in range(4)]
    buckets = applied(
        lambda name: dates.time_bucket(name, timedelta(hours=1)),
        timestamps,
        "timestamp_ntz",
    )
    assert buckets == list(range(buckets[0], buckets[0] + 4))


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_exact_sum_preserves_precision_at_ten_trillion(spark, partitions):
    df = spark.range(200_000, numPartitions=partitions).selectExpr(
        "id * 50021 / 100 AS amount"
    )
    expected = Decimal(sum(range(200_000)) * 50_021) / 100
    assert df.agg(amounts.exact_sum("amount")).first()[0] == float(expected) > 1e13


def test_exact_sum_does_not_overflow_on_large_amount(spark):
    df = create_local_dataframe(spark, [(1e303,), (0.1,)], "amount double")
    assert df.agg(amounts.exact_sum("amount")).first()[0] == 1e303
