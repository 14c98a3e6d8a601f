from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col, when

from tests.support import to_sorted_lines, create_df
from tillhouse.functions import dates, draws, money


def values(df, column):
    return [value for (value,) in df.select(column).collect()]


def test_net_amount_rounds_half_away_from_zero(spark):
    rows = [
        (1, "4.69", 50),
        (-1, "4.69", 50),
        (2, "10", 120),
        (2, "10", None),
        (None, "1", 0),
    ]
    df = create_df(
        spark, "quantity int, price decimal(18,2), discount decimal(5,2)", rows
    )
    amounts = values(df, money.net_amount(df.quantity, df.price, df.discount))
    assert amounts == [Decimal("2.35"), Decimal("-2.35"), Decimal("-4.00"), None, None]


def test_ratio_avoids_double_rounding_at_any_magnitude(spark):
    just_below_midpoint = ("50000000000.00", 10**13 + 1)
    cases = [("100.00", 20001), ("0.05", 2), ("-0.05", 2), ("-0.01", 3), ("2", 3)]
    cases.append(just_below_midpoint)
    df = create_df(spark, "amount decimal(28,2), n long", cases)
    with localcontext(prec=60):
        expected = [
            (Decimal(a) / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, n in cases
        ]
    assert values(df, money.ratio(df.amount, df.n)) == expected


def test_percentage_is_null_for_null_input_or_non_positive_denominator(spark):
    df = create_df(
        spark, "part long, whole long", [(1, 0), (1, None), (None, 1), (1, -1)]
    )
    assert values(df, money.percentage(df.part, df.whole)) == [None] * 4


def test_mean_avoids_double_rounding(spark):
    price = when(col("id") < 10_000, Decimal("0.01")).otherwise(0).cast(money.MONEY)
    assert to_sorted_lines(spark.range(20_001).agg(money.mean(price))) == ["0.00"]


def test_weeks_start_on_sunday_and_at_new_year(spark):
    days = [date(2022, 1, 1), date(2022, 1, 2), date(2024, 12, 31), date(2000, 12, 31)]
    df = create_df(spark, "day date", [(day,) for day in days])
    assert values(df, dates.week_of_year("day")) == [1, 2, 53, 54]


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    df = create_df(spark, "at timestamp_ntz", [("2024-03-10 02:59:59.750",)])
    assert values(df, dates.hour_start("at")) == [datetime(2024, 3, 10, 2)]
    assert values(df, dates.format_timestamp("at")) == ["2024-03-10 02:59:59"]
    assert values(df, dates.date_key("at")) == [20240310]


def test_days_between_counts_calendar_days(spark):
    timestamps = ("2024-02-01 23:00", "2024-02-15 01:00")
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", [timestamps])
    assert values(df, dates.days_between("a", "b")) == [14]
    assert values(df, dates.days_between("b", "a")) == [-14]


def test_business_id_is_zero_padded_but_not_truncated(spark):
    df = create_df(spark, "n long", [(42,), (999_999,), (1_234_567,)])
    assert values(df, draws.format_business_id("ORD", df.n, 6)) == [
        "ORD-000042",
        "ORD-999999",
        "ORD-1234567",
    ]


def test_hashed_attribute_selects_label_by_md5_of_id(spark):
    df = create_df(spark, "id string", [("CUST-00001",), (None,)])
    labels = list("abcdefghij")
    assert values(df, draws.hashed_attribute("id", labels)) == [
        labels[3237775961 % 10],
        None,
    ]
