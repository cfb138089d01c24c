import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from tallygrove.functions import coding, numeric, text, times
from tests.support import make_df, to_tuples

ATTACHMENT_STYLES = ("secure", "anxious", "avoidant", "fearful_avoidant")


@pytest.fixture
def check(spark):
    def assert_expression_results(data_type, expression, cases):
        inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
        schema = ", ".join(f"{name} {data_type}" for name in "xyz"[: len(inputs[0])])
        results = [
            result
            for (result,) in to_tuples(
                make_df(spark, schema, inputs).select(expression)
            )
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression_results


def test_unmapped_codes_decode_to_null(check):
    check(
        "double",
        coding.decode("x", {1: "yes", 2: "no"}),
        {1: "yes", 2: "no", 1.5: None, 9: None, None: None},
    )
    check(
        "double",
        coding.recode_numeric("x", {1: 5, 2: 3, 3: 1}),
        {1: 5.0, 2: 3.0, 3: 1.0, None: None},
    )


def test_translate_leaves_unmapped_strings_unchanged(check):
    check(
        "string",
        coding.translate("x", {"年齢": "age"}),
        {"年齢": "age", "その他": "その他", None: None},
    )
    check("string", coding.translate("x", {}), {"年齢": "年齢"})


def test_null_maps_to_default_branch_unless_keep_null_is_set(check):
    check(
        "int",
        coding.decode_binary("x", 1, "m", "f"),
        {1: "m", 2: "f", 9: "f", None: "f"},
    )
    check(
        "int",
        coding.decode_binary("x", 1, "m", "f", keep_null=True),
        {1: "m", 9: "f", None: None},
    )
    check(
        "int", coding.education_band("x", keep_null=True), {17: "graduate", None: None}
    )
    check(
        "double",
        coding.label_quadrant("x", "y", 2.5, ATTACHMENT_STYLES, keep_null=True),
        {(3, 3): ATTACHMENT_STYLES[3], (None, 1): None},
    )


def test_band_boundaries(check):
    education_cases = {
        12: "high_school",
        13: "college",
        16: "college",
        17: "graduate",
        None: "graduate",
    }
    check("int", coding.education_band("x"), education_cases)
    check(
        "double",
        coding.age_band("x"),
        {17.5: "18-24", 25: "25-29", 59.9: "55-59", 60: "60+", None: "60+"},
    )
    check(
        "double",
        coding.risk_band("x"),
        {0.149: "low", 0.15: "mild", 0.30: "caution", 0.50: "high", None: None},
    )


def test_quadrant_labels_and_threshold_flags(check):
    quadrant_cases = dict(
        zip(
            [(2.5, 2.5), (2.6, 2.5), (2.5, 2.6), (2.6, 2.6)],
            ATTACHMENT_STYLES,
            strict=True,
        )
    )
    check(
        "double",
        coding.label_quadrant("x", "y", 2.5, ATTACHMENT_STYLES),
        quadrant_cases | {(None, 1): ATTACHMENT_STYLES[3]},
    )
    check("double", coding.threshold_flag("x", 0), {0: False, 0.1: True, None: None})
    check(
        "double",
        coding.threshold_flag("x", 2.5, inclusive=True),
        {2.49: False, 2.5: True},
    )


def test_to_numeric_parses_only_finite_ascii_decimals(check):
    valid_cases = {
        "0": 0.0,
        "9": 9.0,
        " 4 ": 4.0,
        "-2.5": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1E2": 100.0,
    }
    invalid_inputs = [
        "",
        " ",
        "-",
        ".",
        ":",
        "NaN",
        "Infinity",
        "1e999",
        "3d",
        "4,5",
        "0x1p1",
        "３",
        "\t4",
        "4\n",
        None,
    ]
    check(
        "string", numeric.to_numeric("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_likert_score_is_a_mean_of_two_means(check):
    check(
        "double",
        numeric.row_mean(["x", "y", "z"]),
        {(1, None, 4): 2.5, (None, None, None): None},
    )
    check(
        "double",
        numeric.likert_score(["x"], ["y", "z"]),
        {(5, 2, 2): 4.5, (5, None, 1): 5.0, (5, None, None): None},
    )
    check("double", numeric.likert_score(["x"], []), {5: None})


def test_clipping_preserves_nulls_and_rounds_in_double_precision(check):
    check(
        "double",
        numeric.clip_round("x", 1, 5, 2),
        {1.015: 1.01, 2.125: 2.12, 0: 1.0, math.inf: 5.0, None: None},
    )
    check(
        "double",
        numeric.clip_round("x", -5, 5),
        {2.7: 2, -2.7: -2, 1e300: 5, None: None},
    )
    check(
        "double",
        numeric.floor_to("x", 0.5),
        {2.99: 2.5, -0.1: -0.5, 1e300: 1e300, -math.inf: -math.inf},
    )


def test_logistic_score(check):
    score = numeric.logistic_score(-1, [(numeric.months_to_years("x"), 0.5)], 0.02, 0.8)
    check("int", score, {24: 0.5, -(2**31): 0.02, 2**31 - 1: 0.8, None: None})


def test_key_label_and_metric_formatting(check):
    check(
        "bigint", text.prefixed_key(lit("social"), "x"), {2**40: "social_1099511627776"}
    )
    check(
        "int",
        text.decade_label("x"),
        {19: "10-19", 34: "30-39", 60: "60+", -4: "-10--1", None: None},
    )
    signed_cases = {
        value: f"{value:+.3f}"
        for value in (0.0521, -0.007, 0.0625, -0.0001, 0.9996, 12.5)
    }
    check(
        "double",
        text.format_metric("x", "signed"),
        signed_cases | {-0.0: "+0.000", None: None},
    )
    check(
        "double",
        text.format_metric("x", "percent"),
        {0.145: "14.5%", 0.21: "21.0%", 0.0004: "0.0%", None: None},
    )
    with pytest.raises(ValueError, match="Unknown style"):
        text.format_metric("x", "plain")


def test_period_start_and_date_use_utc(check):
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    check(
        "timestamp",
        times.period_start("x", timedelta(hours=1)),
        {just_before_epoch: -3_600_000_000},
    )
    check(
        "timestamp",
        times.utc_date("x"),
        {
            just_before_epoch: date(1969, 12, 31),
            just_before_epoch + timedelta(seconds=1): date(1970, 1, 1),
        },
    )
