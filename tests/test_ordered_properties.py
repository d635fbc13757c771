"""The bucketed ordered-scan primitives agree with a brute force for any bucket width,
on random tables with a hot key, nulls and ties in the leading order column."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideline.plans.ordered import adjacent, running, with_bucket, with_ordinal, with_time_halo

ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),   # one key holds most rows
                          st.integers(0, 40),                                  # ts with many ties
                          st.one_of(st.none(), st.integers(-5, 20))),         # nullable level
                min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(k, ts, i, v) for i, (k, ts, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id string, ts long, seq long, vc int"), pd.DataFrame(
        data, columns=["id", "ts", "seq", "vc"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(1, 15))
def test_running_matches_brute_force(spark, rows, width):
    df, pdf = _frame(spark, rows)
    b = with_bucket(df, "ts", width)
    out = running(b, ["id"], ["ts", "seq"], [("s", "sum", F.col("vc").cast("long")), ("lo", "min", F.col("vc")),
                                            ("n", "count", F.col("vc")), ("seen", "set", F.col("vc")),
                                            ("f", "first", F.col("seq"))])
    got = {r.seq: (r.s, r.lo, r.n, tuple(sorted(r.seen)), r.f) for r in out.collect()}
    for key, g in pdf.sort_values(["ts", "seq"]).groupby("id"):
        vals = []
        for _, r in g.iterrows():
            if not pd.isna(r.vc):
                vals.append(int(r.vc))
            want = (sum(vals) if vals else None, min(vals) if vals else None, len(vals),
                    tuple(sorted(set(vals))), int(g.seq.iloc[0]))
            assert got[r.seq] == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(1, 15))
def test_ordinal_matches_brute_force(spark, rows, width):
    df, pdf = _frame(spark, rows)
    got = {r.seq: r.rn for r in with_ordinal(with_bucket(df, "ts", width), ["id"], ["ts", "seq"]).collect()}
    for _, g in pdf.sort_values(["ts", "seq"]).groupby("id"):
        assert [got[s] for s in g.seq] == list(range(1, len(g) + 1))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(1, 15), reach=st.integers(0, 6))
def test_range_frame_with_halo_matches_brute_force(spark, rows, width, reach):
    from pyspark.sql import Window
    df, pdf = _frame(spark, rows)
    h = with_time_halo(df, "ts", width, reach)
    w = Window.partitionBy("id", "_bk").orderBy("ts").rangeBetween(-reach, 0)
    got = {r.seq: r.s for r in h.withColumn("s", F.sum("vc").over(w)).where(~F.col("_halo")).collect()}
    assert len(got) == len(pdf)
    for _, r in pdf.iterrows():
        frame = pdf[(pdf.id == r.id) & (pdf.ts >= r.ts - reach) & (pdf.ts <= r.ts)].vc.dropna()
        assert got[r.seq] == (int(frame.sum()) if len(frame) else None)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(1, 15), offset=st.sampled_from([-1, 1]))
def test_adjacent_rows_match_brute_force(spark, rows, width, offset):
    df, pdf = _frame(spark, rows)
    for order in (["ts", "seq"], ["seq"]):
        b = with_bucket(df, order[0], width)
        got = {r.seq: (r.n_seq, r.n_vc) for r in adjacent(b, ["id"], order, offset, ["seq", "vc"], "n_").collect()}
        both = {r.seq for r in adjacent(b, ["id"], order, offset, ["seq", "vc"], "n_", how="inner").collect()}
        for _, g in pdf.sort_values(order).groupby("id"):
            rows_ = [(int(s), None if pd.isna(v) else int(v)) for s, v in zip(g.seq, g.vc)]
            beside = [(None, None), *rows_[:-1]] if offset < 0 else [*rows_[1:], (None, None)]
            assert [got[s] for s, _ in rows_] == beside
            assert both.isdisjoint({s for (s, _), (n, _) in zip(rows_, beside) if n is None})
        assert len(both) == len(pdf) - pdf.id.nunique()
