"""Property tests: rankings and conversions against plain-Python versions on random inputs."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.conversions import lenient_int, strict_int
from staylens.operators import segments as seg

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

working_row = st.tuples(
    st.sampled_from([0, 1, 2, -1]),
    st.integers(0, 3),
    st.integers(0, 2),
    st.sampled_from([50, 66]),
    st.integers(0, 2),
    st.sampled_from([50, 66]),
    st.integers(0, 6),
)


def brute_top(rows, keep, key, k):
    counts = Counter(key(r) for r in rows if keep(r))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(*key_, n) if isinstance(key_, tuple) else (key_, n) for key_, n in ranked]


@SETTINGS
@given(rows=st.lists(working_row, max_size=40), parts=st.integers(1, 5))
def test_rankings_match_brute_force(make_log, rows, parts):
    log = make_log(rows + rows[:3], partitions=parts)  # repeats on purpose
    data = rows + rows[:3]

    def hotel(r):
        return (r[4], r[5], r[6])

    assert [tuple(r) for r in seg.couples_top_hotels(log).collect()] == brute_top(data, lambda r: r[1] == 2, hotel, 3)
    assert [tuple(r) for r in seg.families_unbooked_top_hotels(log).collect()] == brute_top(
        data, lambda r: r[0] != 1 and r[2] > 0, hotel, 3
    )
    assert [tuple(r) for r in seg.domestic_top_country(log).collect()] == brute_top(
        data, lambda r: r[0] == 1 and r[3] == r[5], lambda r: r[5], 1
    )


def python_strict(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def python_lenient(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)", text, flags=re.ASCII):
        return None
    sign = -1 if text.startswith("-") else 1
    whole = text.lstrip("+-").split(".")[0] or "0"
    value = sign * int(whole)
    return value if -(2**31) <= value < 2**31 else None


# Random made-up texts built from digits, signs, points, blanks and non-ASCII digits.
alphabet = st.sampled_from(list("0123456789+-. e\t") + ["٣", "２", "\xa0", "\n"])
texts = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=12)), min_size=1, max_size=60)


@SETTINGS
@given(values=texts)
def test_integer_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    out = df.select(strict_int(F.col("v")).alias("s"), lenient_int(F.col("v"), T.StringType()).alias("l")).collect()
    assert [r["s"] for r in out] == [python_strict(v) for v in values]
    assert [r["l"] for r in out] == [python_lenient(v) for v in values]
