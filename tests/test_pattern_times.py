"""Repetition patterns against a brute-force enumeration on small rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from tideline.operators.patterns import Events, group_times, successive, times


def _rows(seed):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for key in ("hot", "hot", "x"):
        for _ in range(rnd.randint(0, 25)):
            seq += 1
            rows.append((key, rnd.randint(0, 30), seq, rnd.choice([None, 10, 60, 70, 80])))
    return rows


def _brute(rows, n, m, consecutive):
    out = set()
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        seq_a = [(r[2], r[3] is not None and r[3] > 50) for r in ordered]
        if not consecutive:
            seq_a = [x for x in seq_a if x[1]]
        for i in range(len(seq_a)):
            for length in range(n, m + 1):
                run = seq_a[i:i + length]
                if len(run) == length and all(f for _, f in run):
                    out.add((key, tuple(s for s, _ in run), length))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("n,m,consecutive", [(2, 2, False), (2, 2, True), (2, 4, False), (3, 3, True)])
def test_times_matches_brute_force(spark, seed, n, m, consecutive):
    rows = _rows(seed)
    if not rows:
        return
    df = spark.createDataFrame(rows, "id string, ts long, seq long, vc int")
    ev = Events(df, ["id"], "ts", "seq", A=F.col("vc") > 50)
    got = {(r.id, tuple(r.seqs), r.n) for r in times(ev, "A", n, m, consecutive).collect()}
    assert got == _brute(rows, n, m, consecutive)


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_repeats_are_a_parameter(spark, n):
    rows = _rows(5) + [("only", 1, 900, 60)]
    df = spark.createDataFrame(rows, "id string, ts long, seq long, vc int")
    ev = Events(df, ["id"], "ts", "seq", A=F.col("vc") > 50, B=F.col("vc") == 10)
    assert {(r.id, tuple(r.seq_all), n) for r in successive(ev, "A", n).collect()} == _brute(rows, n, n, False)
    want = set()
    for key in {r[0] for r in rows}:
        o = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        groups = [(x[2], y[2]) for x, y in zip(o, o[1:]) if (x[3] or 0) > 50 and y[3] == 10]
        want |= {tuple(groups[i:i + n]) for i in range(len(groups) - n + 1)}
    assert {tuple(zip(r.seq_all, r.b_s_all)) for r in group_times(ev, "A", "B", n).collect()} == want
