import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import groupby
from math import floor

from pyspark.sql.functions import transform

from cofferlake.functions import dates, money, parsing, text
from cofferlake.functions.columns import label
from cofferlake.operators.frames import literal_table


def evaluate(spark, expression, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in literal_table(spark, rows, schema).select(expression).collect()
    ]


def assert_maps(spark, expression, cases, schema="value string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, schema), strict=True))
        == cases
    )


def test_normalize_id_trims_only_spaces_and_converts_blank_to_null(spark):
    cases = {
        " ac1 ": "AC1",
        "  ": None,
        "": None,
        None: None,
        "a1\t": "A1\t",
        "a1\xa0": "A1\xa0",
        "straße": "STRASSE",
    }
    assert_maps(spark, text.normalize_id("value"), cases)


def test_title_case_treats_non_alphanumerics_as_word_boundaries(spark):
    cases = {
        " north-EAST ": "North-East",
        "weaver's 2ND": "Weaver'S 2nd",
        "\tÖZE\xa0ñé": "\tÖze\xa0Ñé",
        "Ana  Velt": "Ana  Velt",
        "AnaVelt": "Anavelt",
        "ßa": "SSa",
        "ⓐⒷ": "ⓐⒷ",
        "": "",
        None: None,
    }
    assert_maps(spark, text.title_case("value"), cases)


def test_title_case_matches_python_reference(spark):
    rng = random.Random(0)
    samples = [
        "".join(rng.choices("AAbbcZ  -'1é\n", k=rng.randrange(9))) for _ in range(2000)
    ]

    def reference_title_case(sample):
        runs = ["".join(run) for _, run in groupby(sample.strip(" "), str.isalnum)]
        return "".join(run[0].upper() + run[1:].lower() for run in runs)

    assert evaluate(spark, text.title_case("value"), samples) == [
        reference_title_case(sample) for sample in samples
    ]


def test_is_email_validates_format(spark):
    # These email addresses are synthetic test data.
    cases = {
        "a@b.c": True,
        "a.b@c.d.e": True,
        "a@b": False,
        "a b@c.d": False,
        "a@@b.c": False,
        "a@b.c\n": False,
    }
    assert_maps(spark, text.is_email("value"), {**cases, None: None})


def test_digits_only_keeps_ascii_digits(spark):
    assert_maps(
        spark,
        text.digits_only("value"),
        {"(000) 12-3": "000123", "१२x": "", None: None},
    )


def test_mask_card_number_keeps_first_and_last_four_for_any_length(spark):
    # These card numbers are synthetic test data.
    cases = {
        "0000-1111-2222-3333": "0000-****-****-3333",
        "12345": "1234-****-****-2345",
        "ab": "ab-****-****-ab",
    }
    assert_maps(spark, text.mask_card_number("value"), cases)


def test_label_falls_back_for_unknown_and_null(spark):
    assert_maps(
        spark,
        label("value", {"SA": "Savings"}, "Other"),
        {"SA": "Savings", "XX": "Other", None: "Other"},
    )


def test_convert_currency_rounds_half_away_from_zero_without_overflow(spark):
    cases = {
        (Decimal("0.05"), Decimal("0.9")): Decimal("0.05"),
        (Decimal("-0.05"), Decimal("0.9")): Decimal("-0.05"),
        (Decimal("9999999999999.99"), Decimal("999999.999999")): Decimal(
            "9999999999989990000.00"
        ),
        (Decimal("1"), None): None,
    }
    assert_maps(
        spark,
        money.convert_currency("amount", "rate"),
        cases,
        "amount decimal(15,2), rate decimal(12,6)",
    )


def test_exact_ratio_matches_fraction_arithmetic(spark):
    rng = random.Random(0)
    just_below_midpoint = (5 * 10**19 - 1, 10**24)
    pairs = [
        (3, 29),
        (1, 20000),
        (-1, 20000),
        (1, -20000),
        just_below_midpoint,
        (10**23, 3),
    ]
    pairs += [
        (rng.randint(-(10**9), 10**9), rng.choice([32, 160, -800, 7, 10**7 + 1]))
        for _ in range(500)
    ]

    def reference_ratio(numerator, denominator):
        rounded = floor(abs(Fraction(numerator, denominator)) * 10**4 + Fraction(1, 2))
        return Fraction(rounded if numerator * denominator >= 0 else -rounded, 10**4)

    rows = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]
    actual = evaluate(
        spark,
        money.exact_ratio("top", "bottom"),
        rows,
        "top decimal(32,2), bottom decimal(32,2)",
    )
    assert [Fraction(ratio) for ratio in actual] == [
        reference_ratio(*pair) for pair in pairs
    ]


def test_exact_ratio_is_null_for_zero_denominator_or_null_input(spark):
    cases = {(1, 0): None, (None, 1): None, (1, None): None}
    assert_maps(
        spark, money.exact_ratio("top", "bottom"), cases, "top bigint, bottom bigint"
    )


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 5)
    assert (
        spark.range(1).select(dates.timestamp_ntz_literal(dst_gap_time)).first()[0]
        == dst_gap_time
    )


def test_month_range_handles_dst_gap_at_midnight(spark, setting):
    months = transform(
        dates.month_range("since", "until"), lambda month: dates.month_label(month)
    )
    with setting("spark.sql.session.timeZone", "America/Asuncion"):
        actual = evaluate(
            spark,
            months,
            [(date(2023, 10, 31), date(2024, 4, 1))],
            "since date, until date",
        )
    assert actual == [
        ["2023-10", "2023-11", "2023-12", "2024-01", "2024-02", "2024-03", "2024-04"]
    ]


def test_amounts_are_parsed_strictly(spark):
    valid_amounts = {
        "5": "5.00",
        "-0.005": "-0.01",
        "007.1": "7.10",
        "9999999999999.994": "9999999999999.99",
    }
    valid_amounts |= {
        "0" * 60 + "1": "1.00",
        "0." + "9" * 60: "1.00",
        "1.004" + "9" * 60: "1.00",
    }
    invalid_amounts = [
        "1e3",
        " 5",
        "+5",
        "5.",
        ".5",
        "1,000",
        "५",
        "5\n",
        "9999999999999.995",
        "9" * 60,
    ]
    cases = {
        raw_value: Decimal(amount) for raw_value, amount in valid_amounts.items()
    } | dict.fromkeys(invalid_amounts)
    assert_maps(spark, parsing.parse_or_null("value", money.MONEY_TYPE), cases)


def test_dates_and_timestamps_are_parsed_strictly(spark):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid_dates = ["2023-02-29", "2024-2-9", "0000-01-01", "2024-01-01 00:00:00"]
    assert_maps(
        spark,
        parsing.parse_or_null("value", "date"),
        valid_dates | dict.fromkeys(invalid_dates),
    )

    valid_timestamps = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    invalid_timestamps = [
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-03-10T10:00:00",
        "2024-04-31 10:00:00",
    ]
    assert_maps(
        spark,
        parsing.parse_or_null("value", "timestamp_ntz"),
        valid_timestamps | dict.fromkeys(invalid_timestamps),
    )


def test_parses_quoted_fields_of_any_length(spark):
    long_text = 'a "b", ' * 20_000
    cases = {
        'a,"b,c","say ""hi"""': ["a", "b,c", 'say "hi"'],
        ',"",': ["", "", ""],
        'a,b,"' + long_text.replace('"', '""') + '"': ["a", "b", long_text],
        **dict.fromkeys(["a,b", "a,b,c,d", 'a,b,"c', 'a,b"c,d', 'a,"b"c,d', ""]),
    }
    assert_maps(
        spark, transform(parsing.split_quoted("value", 3), parsing.unquote), cases
    )
