from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from xml.etree import ElementTree

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests import by_hand
from tests.shops import DATES
from tillroll.functions import markup, money, tax_ids, text, times

# Each example is a whole column of values, so a few examples give enough coverage.
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"n int, value {data_type}"
    ).coalesce(1)
    return [
        value for _, value in sorted(df.select("n", column_fn(col("value"))).collect())
    ]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_gross_amount_is_exact_for_every_price_up_to_1000(spark):
    net = (col("id") * lit(money.CENT)).cast(money.AMOUNT_TYPE)
    prices_df = spark.range(-500, 100_001).select(
        net, money.gross_amount(net, lit(Decimal(23)))
    )
    for price, gross in prices_df.collect():
        assert gross == (price * Decimal("1.23")).quantize(money.CENT, ROUND_HALF_UP)


def test_format_money(spark):
    cases = {
        "1234.505": "1234.51",
        "-1234.505": "-1234.51",
        "-0.004": "0.00",
        "7": "7.00",
    }
    assert_maps(
        spark, lambda value: money.format_money(value.cast(money.AMOUNT_TYPE)), cases
    )


def test_format_quantity(spark):
    cases = {
        "2": "2",
        "0.5": "0.500",
        "2.0004": "2.000",
        "-0.0004": "0.000",
        "-1.0005": "-1.001",
    }
    assert_maps(
        spark, lambda value: money.format_quantity(value.cast(money.AMOUNT_TYPE)), cases
    )


def test_printed_vat_rate_is_truncated(spark):
    cases = {"23": 23, "5.5": 5, "-0.5": 0, None: 0}
    assert_maps(
        spark, lambda value: money.printed_vat_rate(value.cast("decimal(7,4)")), cases
    )


def test_leading_integer(spark):
    cases = {
        "12abc": 12,
        " \t\n\v\f\r12": 12,
        "2.9": 2,
        "-2.9": -2,
        "1e2": 100,
        "120e-1": 12,
        "1.e1": 10,
        ".5e1": 5,
        "0.0012e4": 12,
        "7e": 7,
        "0." + "9" * 60: 0,
        "0" * 60 + "5": 5,
        "1" + "0" * 60 + "e-59": 10,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": 0,
        "1e99999999999999999999": 0,
        "1e2147483647": 0,
        "0e5": 0,
        "E5": 0,
        "１２": 0,
        "\u00a012": 0,
        ".": 0,
        "": 0,
        None: 0,
    }
    assert_maps(spark, text.leading_integer, cases)


@few_examples
@given(st.lists(st.text("0019.eE+- x", max_size=6), min_size=200, max_size=200))
def test_leading_integer_matches_reference(spark, texts):
    assert evaluate(spark, text.leading_integer, texts) == list(
        map(by_hand.leading_integer, texts)
    )


@few_examples
@given(
    st.lists(st.text("aż€🌿\u0301 ", min_size=8, max_size=45), min_size=50, max_size=50)
)
def test_truncate_to_bytes_keeps_longest_valid_utf8_prefix(spark, names):
    expected = [name.encode()[:40].decode(errors="ignore") for name in names]
    assert (
        evaluate(spark, lambda name: text.truncate_to_bytes(name, 40), names)
        == expected
    )


@few_examples
@given(st.lists(st.text("a&<>\"'\t\n\r;#ż🌿 \x85"), min_size=50, max_size=50))
def test_escaped_attributes_round_trip(spark, values):
    elements = evaluate(
        spark, lambda raw: markup.element("a", {"v": markup.escape(raw)}), values
    )
    assert [ElementTree.fromstring(element).get("v") for element in elements] == values


def test_escape_drops_invalid_xml_characters(spark):
    assert_maps(spark, markup.escape, {"a\x00\x0b\x1f\ufffe\uffffb\x7f": "ab\x7f"})


def test_element_omits_null_attributes_and_self_closes_when_empty(spark):
    cases = {None: "<a/>", "": '<a v=""/>', "x": '<a v="x">x</a>'}
    assert_maps(spark, lambda value: markup.element("a", {"v": value}, value), cases)


def test_fill_template_inserts_values_literally(spark):
    cases = {"{value} %s": "nr {value} %s!", None: "nr !"}
    assert_maps(spark, lambda _: text.fill_template("nr {value}!"), cases)


def test_parse_time_accepts_only_strictly_valid_timestamps(spark):
    assert_maps(
        spark,
        times.parse_time,
        {date: by_hand.parse_strict_timestamp(date or "") for date in DATES},
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    in_gap = datetime(2023, 3, 26, 2, 30, 0, 900_000)
    start = times.timestamp_literal(datetime(2023, 3, 26, 1, 30))
    assert_maps(
        spark, times.time_text, {in_gap: "2023-03-26 02:30:00"}, "timestamp_ntz"
    )
    assert_maps(
        spark, partial(times.seconds_between, start), {in_gap: 3600}, "timestamp_ntz"
    )


def test_tax_id_validation_errors(spark):
    # Synthetic tax IDs.
    cases = {
        "0000000017": None,
        "pl 000-000-00-17": None,
        "0000000018": "checksum",
        "0000000030": "checksum",
        "PLPL0000000017": "format",
        "0000000017\n": "format",
        "-": "format",
    }
    assert_maps(
        spark,
        lambda raw: tax_ids.tax_id_validation_error(tax_ids.clean_tax_id(raw)),
        cases,
    )
