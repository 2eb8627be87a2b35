"""The column functions. All numbers, tax ids and garbled values are made up for the tests."""

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from counterfoil.functions import amounts, dates, numbers, tax_ids, text
from counterfoil.operators.frames import create_local_df
from counterfoil.session import configured
from tests.support import brute_force
from tests.support.spark import collect_tuples


def evaluate_function(spark, function, values, data_type="string"):
    result_df = create_local_df(spark, zip(values), f"value {data_type}").select(
        function("value")
    )
    return dict(zip(values, (row[0] for row in collect_tuples(result_df))))


# Ledger number, portal number, then results for the five rules, numbers_match (their OR) and numbers_agree. N is null.
NUMBER_PAIRS = [
    ("101", "101", "TTTTT TT"),
    ("0042", "42", "TTTTF TT"),
    ("42", "0042", "TTTFF TT"),
    ("A7/23", "A7/24", "FTFFF TT"),
    ("AB/015", "XY/15", "FFTFF TT"),
    ("AB/23/9", "XY/24/09", "FFTFF TF"),
    ("INV-55-A", "55", "FFFTF TT"),
    ("W-5", "W_5", "FFFTF TF"),
    ("AB1", "A\\B1", "FFFTF TF"),
    ("77-B", "TAX77", "FFFFT TT"),
    ("1999", "X1", "FFFFT TT"),
    ("5/23-24", "6/23-24", "FFTFF TT"),
    ("A/", "B/0", "FFTFF TT"),
    ("7-B", "TAX007", "FFFFF FF"),
    ("inv9", "INV9", "FFFFF FF"),
    ("ABC", "XYZ", "FFFFN NF"),
    ("A/B/C", "X/Y/C", "FFTFN TF"),
    ("ABC", "", "FFFTN TF"),
    ("A\\", "A\\", "TTTFN TT"),
    ("xA%", "A\\", "FFFTN TF"),
    (None, "7", "NNNNN NF"),
]


def test_number_rules_on_known_pairs(spark):
    df = create_local_df(spark, NUMBER_PAIRS, "ours string, theirs string")
    predicates = [*numbers.RULES.values(), numbers.numbers_match, numbers.numbers_agree]
    results = collect_tuples(
        df.select(
            *(
                predicate("ours", "theirs").alias(predicate.__name__)
                for predicate in predicates
            )
        )
    )
    value_by_code = {"T": True, "F": False, "N": None}
    assert results == [
        tuple(value_by_code[code] for code in codes.replace(" ", ""))
        for *_, codes in NUMBER_PAIRS
    ]


def test_number_rules_match_brute_force_on_random_special_characters(spark):
    rng = random.Random(3)
    alphabet = "01/AEQ%_\\\\.*()[$\n\N{GRINNING FACE}"
    pairs = [
        [
            "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
            for length_limit in (9, 5)
        ]
        for _ in range(6000)
    ]
    df = create_local_df(spark, pairs, "ours string, theirs string")
    results = collect_tuples(
        df.select(
            *(
                rule("ours", "theirs").alias(name)
                for name, rule in numbers.RULES.items()
            )
        )
    )
    for pair, result in zip(pairs, results):
        assert {
            name for name, matched in zip(numbers.RULES, result) if matched
        } == brute_force.get_matching_rules(*pair), pair


def test_match_contains_does_not_hang_on_many_wildcards(spark):
    pattern = "a%" * 150 + "b"
    df = create_local_df(
        spark, [("a" * 400, pattern), ("a" * 400 + "b", pattern)], "t string, g string"
    )
    assert collect_tuples(df.select(numbers.match_contains("t", "g"))) == [
        (False,),
        (True,),
    ]


@pytest.mark.parametrize("rules", [[], ["unpadded", "sounds_like"]])
def test_rejects_empty_or_unknown_rules(rules):
    with pytest.raises(ValueError, match="choose one or more"):
        numbers.validate_rules(rules)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            numbers.clean_ledger_number,
            {
                "101 / 1-Apr": "101",
                "7/A": "7/A",
                "7  / a / b": "7 ",
                " / x": "",
                "": "",
            },
        ),
        (numbers.strip_leading_zeros, {"0040": "40", "000": "", "A01": "A01"}),
        (numbers.first_digit_run, {"AB007/23": "007", "ABC": None, "٣": None}),
        (numbers.number_layout, {"AB/23-24/07": "A/9-9/9", "inv_Z1": "a_A9", "": ""}),
        (
            numbers.literal_runs,
            {"AB_12%\\%x": ["AB", "12", "%x"], "%_": [], "A\\": ["A%"]},
        ),
        (
            text.strip,
            {
                " a b\t": "a b",
                "\xa0é\N{IDEOGRAPHIC SPACE}": "é",
                "à": "à",
                "~a": "~a",
                "\n": "",
                None: None,
            },
        ),
        (text.fold, {"o'Neil & Söhne-2": "ONEILSHNE2", "ı": "", "None": "NONE"}),
        (
            text.fold_or_null,
            {"a-1": "A1", "--": None, "None": None, "none": "NONE", None: None},
        ),
        (text.trigrams, {"ABABA": ["ABA", "BAB"], "AB": []}),
        (tax_ids.holder, {"41ZVOQK4071M1ZJ": "ZVOQK4071M", "41ZVOQK4071M1Z": None}),
        (
            tax_ids.region_code,
            {"41Z": "41", "4": "unknown", "4Z1": "unknown", "": "unknown"},
        ),
        (
            tax_ids.tax_id_status,
            {"41ZVOQK4071M1ZJ": "valid", "41ZVOQK4017M1ZJ": "bad_check"},
        ),
        (tax_ids.tax_id_status, {"41zvoqk4071m1zj": "bad_shape", "None": "missing"}),
    ],
)
def test_text_functions(spark, function, expected):
    assert evaluate_function(spark, function, list(expected)) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dates_parse_in_feed_format_or_return_null(spark, ansi):
    day = date(2023, 4, 1)
    unparseable = dict.fromkeys(
        [None, "", "None", "1-Apr-23", "1-4-23", "٠١-٠٤-٢٠٢٣", "2023", "01-04-2023\n"]
    )
    portal_cases = {
        "01-04-2023": day,
        "1/4.2023": day,
        "29-2-2024": date(2024, 2, 29),
        "10-10-1582": date(1582, 10, 10),
    }
    portal_cases |= (
        dict.fromkeys(
            ["29-02-2023", "01-04-0999", "2023-04-01", "01-04-2023 00:00", "0-4-2023"]
        )
        | unparseable
    )
    ledger_cases = {
        "2023-04-01 00:00:00": day,
        "2023.4/1": day,
        "2023-04-01 any\nthing": day,
        "1000-1-1": date(1000, 1, 1),
    }
    ledger_cases |= (
        dict.fromkeys(["2023-13-01", "2023-04-01T00:00", "01-04-2023", "12023-04-01"])
        | unparseable
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_function(spark, dates.parse_portal_date, list(portal_cases))
            == portal_cases
        )
        assert (
            evaluate_function(spark, dates.parse_ledger_date, list(ledger_cases))
            == ledger_cases
        )


def test_amounts_are_rounded_half_to_even(spark):
    expected = {
        "100.5": 100,
        "101.5": 102,
        "-2.5": -2,
        "100.49": 100,
        "100.51": 101,
        "1.18000E+03": 1180,
        "+7.": 7,
    }
    expected |= {".6": 1, "-0.2": 0, "999999999999": 999999999999}
    expected |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "1,180.00",
            "NaN",
            "Infinity",
            "1e12",
            "-1e999",
            "12d",
            "0x1p3",
            "₹5",
        ]
    )
    actual = evaluate_function(spark, amounts.round_amount, list(expected))
    assert actual == expected
    assert math.copysign(1, actual["-0.2"]) == 1


def test_percent_gap_is_rounded_half_away_from_zero(spark):
    cases = [
        (2000, 1997, 0.2),
        (2000, 2003, 0.2),
        (-400, 0, 100),
        (472, 1472, 211.9),
        (0, 0, 100),
        (None, 5, 100),
    ]
    cases += [
        (2_000_000_001, 1_999_000_001, 0.0),
        (2e15, 1.999e15, 0.1),
        (1, 1e12, 1e14 - 100),
        (3, None, 100),
    ]
    df = create_local_df(spark, cases, "ledger double, portal double")
    assert collect_tuples(df.select(amounts.percent_gap("ledger", "portal"))) == [
        case[2:] for case in cases
    ]


def test_days_are_utc_and_24_hours_in_any_session_time_zone(spark):
    expected = {
        datetime(2024, 3, 31, 23, 59, 59, 999999, UTC): date(2024, 3, 31),
        datetime(2024, 4, 1, tzinfo=UTC): date(2024, 4, 1),
        datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31),
    }
    assert (
        evaluate_function(spark, dates.utc_day, list(expected), "timestamp") == expected
    )
    after_dst_change = dates.add_days(dates.utc_midnight(date(2024, 3, 1)), 31)
    assert (
        spark.range(1)
        .select(after_dst_change == dates.utc_midnight(date(2024, 4, 1)))
        .first()[0]
    )


def test_fiscal_year_starts_in_april(spark):
    expected = {date(2024, 3, 31): 2023, date(2024, 4, 1): 2024}
    assert (
        evaluate_function(spark, dates.fiscal_year, list(expected), "date") == expected
    )


def test_sum_or_zero_returns_zero_when_no_rows_match(spark):
    assert collect_tuples(
        spark.range(3).agg(amounts.sum_or_zero("id", col("id") > 5))
    ) == [(0,)]
