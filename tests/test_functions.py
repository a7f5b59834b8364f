from quire.functions import (
    is_decimal,
    is_digits,
    is_int32,
    parse_day_month_year,
    split_key_rest,
    tokenize,
    unquote,
)
from quire.functions.text import is_blank, strip


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_tokenize_separators(spark):
    # Space, tab, LF, CR and FF separate; vertical tab and no-break space do not.
    text = "a b\tc\nd\re\ff\x0bg h i  j"
    got = one_col(spark, [text]).select(tokenize("v").alias("t")).first()["t"]
    assert got == ["a", "b", "c", "d", "e", "f\x0bg", "h i", "j"]


def test_tokenize_blank_and_null(spark):
    rows = one_col(spark, ["", "  \t ", None]).select(tokenize("v").alias("t")).collect()
    assert [r["t"] for r in rows] == [[], [], None]


def test_numeric_rules(spark):
    values = ["12", "-3", "1.5", "", '"CLAIMS"', "x", " 7", "12\n", "99999999999", None]
    df = one_col(spark, values).select(
        "v", is_digits("v").alias("d"), is_int32("v").alias("i"), is_decimal("v").alias("x")
    )
    got = {r["v"]: (r["d"], r["i"], r["x"]) for r in df.collect()}
    assert got["12"] == (True, True, True)
    assert got["-3"] == (False, True, True)
    assert got["1.5"] == (False, False, True)
    for junk in ["", '"CLAIMS"', "x", " 7", "12\n", None]:
        assert got[junk] == (False, False, False)
    assert got["99999999999"] == (True, False, True)


def test_unquote(spark):
    values = ['"US"', "US", '"', '""', '"US', 'a"b"', None]
    got = [r[0] for r in one_col(spark, values).select(unquote("v")).collect()]
    assert got == ["US", "US", '"', "", '"US', 'a"b"', None]


def test_split_key_rest(spark):
    k, r = split_key_rest("v", ",")
    got = [tuple(x) for x in one_col(spark, ["a,b,c", "d", ""]).select(k, r).collect()]
    assert got == [("a", "b,c"), ("d", ""), ("", "")]


def test_day_month_year(spark):
    values = ["05-Mar-2009", "05-MAR-2009", "05-mar-2009", "31-Feb-2009", "29-Feb-2008", "2009-03-05",
              " 05-Mar-2009", "5-Mar-2009", "", None]
    got = [r[0] for r in one_col(spark, values).select(parse_day_month_year("v").cast("string")).collect()]
    assert got == ["2009-03-05", "2009-03-05", "2009-03-05", None, "2008-02-29", None, None, None, None, None]


def test_blank_and_strip(spark):
    df = one_col(spark, ["", " \t\r\f", " x ", "\x0b"]).select(is_blank("v").alias("b"), strip("v").alias("s"))
    rows = df.collect()
    assert [r["b"] for r in rows] == [True, True, False, False]
    assert [r["s"] for r in rows] == ["", "", "x", ""]
