from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.support import at, make_df, settings
from viewledger.functions.bodies import items_of, parse_pagination
from viewledger.functions.durations import (
    duration_band,
    duration_iso,
    duration_seconds,
    duration_text,
)
from viewledger.functions.metrics import like_rate
from viewledger.functions.numbers import parse_integer, rounded_mean, total
from viewledger.functions.times import (
    days_between,
    months_before,
    parse_rfc3339,
    time_literal,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def any_session(spark, request):
    time_zone = "America/Sao_Paulo"
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": time_zone,
        },
    ):
        yield


def assert_maps(spark, column_func, data_type, cases):
    df = make_df(spark, f"given {data_type}", [(value,) for value in cases])
    assert dict(df.select("given", column_func("given")).collect()) == cases


def test_parse_integer(spark):
    valid = {
        "007": 7,
        "-1": -1,
        "+5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        "1.5",
        "2e3",
        " 5",
        "5\n",
        "1,000",
        "n/a",
        "-",
        "٣",
        str(2**63),
        None,
    ]
    assert_maps(spark, parse_integer, "string", valid | dict.fromkeys(invalid))


def test_duration_seconds(spark):
    valid = {
        "PT1H2M3S": 3723,
        "PT1.9S": 1,
        "PT2M7,5S": 127,
        "P1DT1H": 90000,
        "P1W1D": 691200,
    }
    zero = [
        "P0D",
        "",
        "junk",
        "pt5m",
        "-PT5S",
        "P1M",
        "PT1.5H",
        "PT5S\n",
        f"P{10**17}W",
        None,
    ]
    assert_maps(spark, duration_seconds, "string", valid | dict.fromkeys(zero, 0))


def test_duration_text(spark):
    cases = {
        0: "0:00:00",
        3723: "1:02:03",
        86399: "23:59:59",
        90000: "1 day, 1:00:00",
        172803: "2 days, 0:00:03",
        2**63 - 1: "106751991167300 days, 15:30:07",
        -1: None,
        None: None,
    }
    assert_maps(spark, duration_text, "bigint", cases)


def test_duration_iso(spark):
    cases = {
        93784: "P1DT2H3M4S",
        604800: "P7D",
        0: "PT0S",
        3601: "PT1H1S",
        -1: None,
        None: None,
    }
    assert_maps(spark, duration_iso, "bigint", cases)


def test_duration_band_medium_bounds_are_inclusive(spark):
    cases = {
        0: "short",
        1799: "short",
        1800: "medium",
        3600: "medium",
        3601: "long",
        None: None,
    }
    assert_maps(spark, duration_band, "bigint", cases)


def test_parse_rfc3339(spark):
    valid = {
        "2018-11-04T00:30:00Z": at("2018-11-04 00:30:00"),
        "2024-01-01T00:15:00+05:30": at("2023-12-31 18:45:00"),
        "2023-12-31t23:45:00.1234567-00:30": at("2024-01-01 00:15:00.123456"),
        "2016-12-31T23:59:60Z": at("2017-01-01"),
        "1990-12-31T15:59:60.5-08:00": at("1991-01-01 00:00:00.5"),
    }
    invalid = [
        "2025-02-30T10:00:00Z",
        "2024-05-01T25:61:00Z",
        "2024-05-01T10:00:00",
        "2024-05-01",
        "",
    ]
    invalid += ["2016-12-30T23:59:60Z", "2016-12-31T12:00:60Z", "2016-12-31T23:59:61Z"]
    assert_maps(spark, parse_rfc3339, "string", valid | dict.fromkeys([*invalid, None]))


def test_parse_pagination_requires_a_single_json_object(spark):
    # The malformed bodies are synthetic test data.
    valid = ["{}", ' {"items": [1]}\n', '{"items": 5}', '{"complete": 1, "flaw": 2}']
    invalid = [
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{}}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": [1,]}',
    ]
    invalid += [
        '{"items":[{"id":"a"}]},"etag":"x"',
        "{},{}",
        '{}],"x":[{}',
        "{}]}",
        "{},",
        '""',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False)
    assert_maps(spark, lambda body: parse_pagination(body).isNotNull(), "string", cases)


def test_item_positions_are_preserved_regardless_of_type(spark):
    cases = {
        '{"items": [{"a": 1}, null, 5]}': ['{"a":1}', None, "5"],
        '{"items": {}}': None,
    }
    assert_maps(spark, items_of, "string", cases)


def test_rates_round_half_away_from_zero(spark):
    rng = Random(1)
    ties = [
        (odd * scale, 20000 * scale)
        for odd in range(-2001, 40001, 2)
        for scale in (1, 7919)
    ]
    samples = [(rng.randrange(10**11), rng.randrange(1, 10**11)) for _ in range(5000)]
    rates_df = make_df(spark, "likes bigint, views bigint", ties + samples).select(
        "*", like_rate()
    )
    for likes, views, rate in rates_df.collect():
        exact_rate = Decimal(100 * likes) / views
        assert rate == float(exact_rate.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_bigint_overflow_makes_total_null_but_not_mean(spark):
    df = make_df(spark, "views bigint", [(2**62,), (2**62,)])
    assert tuple(df.agg(total("views"), rounded_mean("views")).first()) == (
        None,
        2.0**62,
    )


def test_days_between_ignores_daylight_saving(spark):
    df = make_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [("2018-11-04", "2018-11-05 12:00")]
    )
    assert df.select(days_between("a", "b")).first()[0] == 1.5


def test_time_literals_are_utc(spark):
    noon = datetime(2024, 1, 1, 12)
    timestamps = [
        noon,
        noon.replace(tzinfo=UTC),
        datetime.fromisoformat("2024-01-01T09:00-03:00"),
    ]
    assert set(spark.range(1).select(*map(time_literal, timestamps)).first()) == {noon}


def test_months_before_rolls_nonexistent_day_into_next_month():
    assert months_before(at("2026-01-22 15:00"), 24) == at("2024-01-22")
    assert months_before(at("2024-02-29"), 24) == at("2022-03-01")
