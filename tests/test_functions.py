from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import add_months, current_date, lit

from tallymill.functions import dates, lists, numbers, text


def assert_evaluates_to(spark, expression, schema, cases):
    """Check a column expression against `cases`, which maps each input (or input tuple) to its expected value."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    actual = [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]
    assert dict(zip(cases, actual)) == cases


def test_completed_months(spark):
    cases = {
        (date(2021, 1, 31), date(2021, 2, 28)): 0,
        (date(2020, 2, 29), date(2021, 2, 28)): 11,
        (date(2019, 9, 8), date(2020, 9, 8)): 12,
        (date(2025, 2, 14), date(2025, 1, 15)): 0,
        (date(2025, 2, 15), date(2025, 1, 15)): -1,
        (None, date(2025, 1, 15)): None,
    }
    assert_evaluates_to(
        spark, dates.completed_months("a", "b"), "a date, b date", cases
    )


def test_completed_months_matches_monthly_anniversary_count(spark):
    def count_anniversaries(start, end):
        def get_anniversary(months):
            return *divmod(start.year * 12 + start.month - 1 + months, 12), start.day

        return sum(
            get_anniversary(months) <= (end.year, end.month - 1, end.day)
            for months in range(1, 6)
        )

    days = [date(2019, 12, 25) + timedelta(offset) for offset in range(100)]
    cases = {
        (a, b): count_anniversaries(a, b) - count_anniversaries(b, a)
        for a in days
        for b in days
    }
    assert_evaluates_to(
        spark, dates.completed_months("a", "b"), "a date, b date", cases
    )


def test_age(spark):
    cases = {
        date(2005, 2, 28): 20,
        date(2004, 2, 29): 20,
        date(2026, 2, 27): 0,
        date(2026, 2, 28): -1,
        None: None,
    }
    assert_evaluates_to(spark, dates.age("a", date(2025, 2, 28)), "a date", cases)


def test_age_uses_current_date_when_as_of_is_none(spark):
    birthdate_df = spark.range(1).select(
        add_months(current_date(), -30 * 12 - 1).alias("a")
    )
    assert birthdate_df.select(dates.age("a", None)).first()[0] == 30


def test_parse_long_date(spark):
    valid = {" August 4, 2017": date(2017, 8, 4), "MARCH 07, 2021": date(2021, 3, 7)}
    invalid = [
        "Aug 4, 2017",
        "August  4, 2017",
        "August 4, 17",
        "February 30, 2021",
        "May 1, 2020\n",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, dates.parse_long_date("a"), "a string", valid | dict.fromkeys(invalid)
    )


def test_parse_us_date(spark):
    valid = {"3/6/2023": date(2023, 3, 6), " 02/29/2020 ": date(2020, 2, 29)}
    invalid = ["2/30/2023", "3/6/23", "2023-03-06", "\t3/6/2023", "3/6/0000", None]
    assert_evaluates_to(
        spark, dates.parse_us_date("a"), "a string", valid | dict.fromkeys(invalid)
    )


def test_strict_date_parsing_raises_on_invalid_input_but_allows_null(spark):
    strict_expr = dates.parse_us_date("a", strict=True)
    assert_evaluates_to(
        spark, strict_expr, "a string", {"3/6/2023": date(2023, 3, 6), None: None}
    )
    with pytest.raises(PySparkException, match="2/30/2023"):
        assert_evaluates_to(spark, strict_expr, "a string", {"2/30/2023": None})


def test_timestamp_ntz_functions_ignore_dst_in_session_time_zone(spark):
    in_gap = datetime(2024, 9, 8, 0, 30)
    after_gap = datetime(2024, 9, 8, 5, 59, 59)
    hour_cases = {
        in_gap: datetime(2024, 9, 8, 0),
        after_gap: datetime(2024, 9, 8, 5),
        None: None,
    }
    assert_evaluates_to(spark, dates.hour_start("a"), "a timestamp_ntz", hour_cases)
    assert_evaluates_to(
        spark,
        dates.weekday_name("a"),
        "a timestamp_ntz",
        {in_gap: "Sunday", None: None},
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = {
        (201, 200): Decimal("1.01"),
        (-201, 200): Decimal("-1.01"),
        (1_004_999_999, 10**9): Decimal("1.00"),
        (7, 0): None,
        (None, 2): None,
    }
    assert_evaluates_to(spark, numbers.rounded_ratio("a", "b"), "a long, b long", cases)


def test_integer_divide_truncates_toward_zero(spark):
    assert_evaluates_to(
        spark,
        numbers.integer_divide("a", "b"),
        "a int, b int",
        {(7, 2): 3, (-7, 2): -3, (7, 0): None},
    )


def test_band_upper_bounds_are_inclusive(spark):
    cases = {-1: "low", 5: "low", 6: "middle", 9: "middle", 10: "high", None: "high"}
    assert_evaluates_to(
        spark, numbers.band("a", {"low": 5, "middle": 9, "high": None}), "a int", cases
    )


def test_parse_unsigned_number(spark):
    cases = {" 1 ": 1.0, "0.25": 0.25} | dict.fromkeys(
        ["15%", "1e1", "-1", ".5", "1.", "NaN", "1\n", "", None]
    )
    assert_evaluates_to(spark, numbers.parse_unsigned_number("a"), "a string", cases)


def test_contains_ignore_case_treats_wildcards_as_literals(spark):
    cases = {"100%_SURE": True, "100 of sure": False, None: None}
    assert_evaluates_to(
        spark, text.contains_ignore_case("a", "0%_s"), "a string", cases
    )


def test_fold_case_and_accents_applies_no_other_normalization(spark):
    cases = {
        "CafÉ": "cafe",
        "Cafe\u0301": "cafe",
        "Straße": "straße",
        "Øst": "øst",
        "ﬁ\t": "ﬁ\t",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, text.fold_case_and_accents("a"), "a string", cases)


def test_concat_text_treats_null_as_empty_string(spark):
    cases = {("Ann", None): "Ann ", (None, None): " "}
    assert_evaluates_to(
        spark, text.concat_text("a", lit(" "), "b"), "a string, b string", cases
    )


def test_split_list_and_distinct_entries(spark):
    assert_evaluates_to(
        spark,
        lists.split_list("a"),
        "a string",
        {"A, B,": ["A", " B", ""], " ": [" "], "": None, None: None},
    )
    assert_evaluates_to(
        spark, lists.split_list("a", "|"), "a string", {"A|B": ["A", "B"]}
    )
    assert_evaluates_to(
        spark,
        lists.distinct_entries("a"),
        "a string",
        {"A, a,, A ": ["A", "a"], " ": [], None: []},
    )


def test_distinct_entries_matches_python_reference(spark):
    texts = [
        "".join(parts) for parts in product(["a", " ", ",", "😀", "\n"], repeat=5)
    ] + ["a😀 " * 100_000]
    cases = {
        line: list(
            dict.fromkeys(filter(None, (part.strip(" ") for part in line.split(","))))
        )
        for line in texts
    }
    assert_evaluates_to(spark, lists.distinct_entries("a"), "a string", cases)
