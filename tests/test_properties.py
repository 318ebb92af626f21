"""Property tests: the line rules and rolling aggregates against plain Python."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from keyedflow.operators.rolling import rolling_max_by, rolling_reduce_sum

STRICT = re.compile(r"[+-]?[0-9]+")


def java_split(line):
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def parse(line):
    p = java_split(line)
    if len(p) < 3:
        return "too_few_fields"
    if not STRICT.fullmatch(p[1]) or not -(2**63) <= int(p[1]) < 2**63:
        return "bad_ts"
    if not STRICT.fullmatch(p[2]) or not -(2**31) <= int(p[2]) < 2**31:
        return "bad_vc"
    return (p[0], int(p[1]), int(p[2]))


PIECES = st.sampled_from(["", " ", "  ", "\t", "a", "s1", "7", "-3", "+08", "2147483648",
                          "99999999999999999999", "1.5", "٣", "x y"])
LINES = st.lists(PIECES, max_size=7).map("".join)
FAST = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3),
                          st.one_of(st.none(), st.integers(-2, 2))), min_size=1, max_size=30)


@FAST
@given(ROWS, st.sampled_from([None, 2]))
def test_rolling_matches_fold(spark, rows, split_rows):
    data = [(i, k, ts, vc) for i, (k, ts, vc) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, id string, ts bigint, vc int")
    best, total, want_peak, want_sum = {}, {}, {}, {}
    for seq, k, ts, vc in data:
        if vc is not None:
            if k not in best or vc >= best[k][1]:
                best[k] = (ts, vc)
            total[k] = total.get(k, 0) + vc
        want_peak[seq] = best.get(k, (None, None))
        want_sum[seq] = (ts, total.get(k))
    peak = {r["seq"]: (r["ts"], r["vc"]) for r in
            rolling_max_by(df, ["id"], ["seq"], "vc", ["ts"], split_rows=split_rows).collect()}
    summed = {r["seq"]: (r["ts"], r["vc"]) for r in
              rolling_reduce_sum(df, ["id"], ["seq"], "vc", split_rows=split_rows).collect()}
    assert peak == want_peak and summed == want_sum
