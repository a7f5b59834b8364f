"""Column expressions against plain-Python versions on generated strings (one Spark job per
generated batch)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.functions import is_decimal, is_digits, is_int32, split_key_rest, tokenize, unquote
from quire.session import fresh_dir

ALPHABET = st.sampled_from(list("ab1-.,\"' \t\n\r\f\x0b éЖ9"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


def python_unquote(s):
    return s[1:-1] if len(s) >= 2 and s[0] == '"' and s[-1] == '"' else s


def python_int32(s):
    return re.fullmatch(r"-?[0-9]+", s) is not None and -(2**31) <= int(s) < 2**31


@settings(max_examples=12, deadline=None)
@given(TEXTS)
def test_expressions_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    k, r = split_key_rest("v", ",")
    rows = df.select(
        "v", tokenize("v").alias("t"), is_digits("v").alias("d"), is_int32("v").alias("i"),
        is_decimal("v").alias("x"), unquote("v").alias("u"), k.alias("k"), r.alias("r"),
    ).collect()
    for row in rows:
        v = row["v"]
        assert row["t"] == re.findall(r"[^ \t\n\r\f]+", v)
        assert row["d"] == (re.fullmatch(r"[0-9]+", v) is not None)
        assert row["i"] == python_int32(v)
        assert row["x"] == (re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) is not None)
        assert row["u"] == python_unquote(v)
        head, sep, rest = v.partition(",")
        assert (row["k"], row["r"]) == (head, rest if sep else "")


def test_fresh_dirs_are_unique_and_below_the_work_root(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.rsplit("/", 1)[0] == b.rsplit("/", 1)[0]
