import pytest

from tripvault.functions.periods import month_list, parse_bound, parse_period_value


@pytest.mark.parametrize(
    "value, expected",
    [
        ("2023/05", (2023, 5, None)),
        ("2023/5", (2023, 5, None)),
        ("23/05", (23, 5, None)),
        ("  2023/04  ", (2023, 4, None)),
        ("2023 / 04", (2023, 4, None)),
        ("２０２３/０７", (2023, 7, None)),  # full-width digits
        ("+2023/+05", (2023, 5, None)),
        ("2023/13", (None, None, "month")),
        ("2023/00", (None, None, "month")),
        ("2023-05", (None, None, "format")),
        ("", (None, None, "format")),
        ("2023/05/01", (None, None, "format")),
        ("May/2023", (None, None, "format")),
        ("2023/", (None, None, "format")),
        ("20_23/05", (None, None, "format")),
        (None, (None, None, "missing")),
    ],
)
def test_parse_bound(value, expected):
    assert parse_bound(value) == expected


def test_parse_period_value_errors():
    assert parse_period_value("2023/05") == (2023, 5)
    with pytest.raises(ValueError, match="1..12"):
        parse_period_value("2023/13")
    with pytest.raises(ValueError, match="YYYY/MM"):
        parse_period_value("2023-05")


def test_month_list_crosses_years():
    assert month_list("2022/10", "2023/02") == [(2022, 10), (2022, 11), (2022, 12), (2023, 1), (2023, 2)]
    assert month_list("2023/05", "2023/05") == [(2023, 5)]
    with pytest.raises(ValueError, match="backwards"):
        month_list("2023/02", "2022/10")


def test_parse_bound_column_matches_python(spark):
    from pyspark.sql import functions as F

    from tripvault.functions.periods import parse_bound_col

    values = ["2023/05", " 23/5 ", "2023/13", "x", None, "２０２３/０７"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["p"]["year"], r["p"]["month"], r["p"]["error"])
           for r in df.select("v", parse_bound_col(F.col("v")).alias("p")).collect()}
    assert got == {v: parse_bound(v) for v in values}
