"""Event patterns over each key's rows in event-time order.

Stages are Spark Columns (conditions on one row); there is no pattern
language.  Each pattern shape is compiled by hand into joins and running
aggregates over the key's ordered rows:

* "next row" relations look into the same bucket of the key's ordered rows;
* "first later row of a kind" is a running minimum in reverse order;
* time-bounded combinations (``within``) are equi-joins on (key, time
  bucket) with the bucket width equal to the time limit, so every pair is
  found exactly once and no key is gathered into one task.

A null condition counts as false.  Rows are ordered by (time, tiebreak).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import floor_to
from tideline.operators.sequence import beside, ordinal, rolling
from tideline.plans.ordered import join_on


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


class Events:
    """A keyed, ordered event table with named stage flags."""

    def __init__(self, df: DataFrame, keys: Sequence[str], t: str = "ts", tiebreak: str = "seq",
                 **stages: Column):
        self.keys = list(keys)
        self.t = t
        self.tiebreak = tiebreak
        self.order = [t, tiebreak]
        out = df
        for name, cond in stages.items():
            out = out.withColumn(f"_{name}", _flag(cond))
        self.df = out

    def numbered(self, df: DataFrame | None = None, name: str = "rn") -> DataFrame:
        return ordinal(self.df if df is None else df, self.keys, self.order, name)

    def next_to(self, offset: int, cols: Sequence[str], prefix: str, how: str = "left", df: DataFrame | None = None) -> DataFrame:
        """Each row with columns of the row before (-1) or after (1) it."""
        return beside(self.df if df is None else df, self.keys, self.order, offset, cols, prefix, how)

    def first_after(self, specs: dict[str, str], df: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
        """For each row, the (t, tiebreak, *carry) of the first strictly later row of each stage."""
        base = self.df if df is None else df
        rev = base.withColumn("_rt", -F.col(self.t)).withColumn("_rs", -F.col(self.tiebreak))
        pos = F.struct(F.col(self.t).alias("t"), F.col(self.tiebreak).alias("s"), *carry)
        out = rolling(rev, self.keys, ["_rt", "_rs"],
                      [(name, "min", F.when(F.col(f"_{stage}"), pos)) for name, stage in specs.items()],
                      inclusive=False)
        return out.drop("_rt", "_rs")

    def count_before(self, stage: str, name: str, df: DataFrame | None = None) -> DataFrame:
        """Number of rows of ``stage`` strictly before each row."""
        base = self.df if df is None else df
        return rolling(base, self.keys, self.order, [(name, "count", F.when(F.col(f"_{stage}"), F.lit(1)))],
                       inclusive=False)


def _later(lt: str, ls: str, rt: str, rs: str) -> Column:
    return (F.col(rt) > F.col(lt)) | ((F.col(rt) == F.col(lt)) & (F.col(rs) > F.col(ls)))


def single(ev: Events, stage: str) -> DataFrame:
    """One match per row satisfying the stage."""
    return ev.df.where(F.col(f"_{stage}"))


def next_is(ev: Events, a: str, b: str, negate: bool = False) -> DataFrame:
    """A rows whose next row exists and is (``negate``: is not) B; adds ``n_<tiebreak>``."""
    pairs = ev.next_to(1, [f"_{b}", ev.tiebreak, ev.t], "n_", how="inner")
    cond = F.col(f"n__{b}")
    return pairs.where(F.col(f"_{a}") & (~cond if negate else cond))


def followed_by(ev: Events, a: str, b: str) -> DataFrame:
    """Each A row with the first later B row (``b_t``, ``b_s``)."""
    f = ev.first_after({"_fb": b})
    return f.where(F.col(f"_{a}") & F.col("_fb").isNotNull()) \
        .withColumn("b_t", F.col("_fb.t")).withColumn("b_s", F.col("_fb.s")).drop("_fb")


def not_followed_by(ev: Events, a: str, b: str, c: str) -> DataFrame:
    """A, then the first later C, with no B strictly between them."""
    f = ev.first_after({"_fc": c, "_fb": b})
    ok = F.col("_fb").isNull() | (F.col("_fb") > F.col("_fc"))
    return f.where(F.col(f"_{a}") & F.col("_fc").isNotNull() & ok) \
        .withColumn("c_t", F.col("_fc.t")).withColumn("c_s", F.col("_fc.s")).drop("_fc", "_fb")


def followed_by_any(ev: Events, a: str, b: str, within: int) -> DataFrame:
    """Every (A, later B) pair of a key with ``b.t - a.t < within``; adds ``b_t``, ``b_s``."""
    t, s = ev.t, ev.tiebreak
    left = ev.df.where(F.col(f"_{a}")).select(*ev.keys, t, s)
    right = ev.df.where(F.col(f"_{b}")).select(*ev.keys, F.col(t).alias("b_t"), F.col(s).alias("b_s"))
    lb = left.withColumn("_tb", F.explode(F.array(floor_to(t, within), floor_to(t, within) + F.lit(within))))
    rb = right.withColumn("_tb", floor_to("b_t", within))
    joined = lb.join(rb, [*ev.keys, "_tb"]).drop("_tb")
    return joined.where(_later(t, s, "b_t", "b_s") & (F.col("b_t") - F.col(t) < within))


def _a_pairs(ev: Events, a: str, within: int, extra_keys: Sequence[str] = (), df: DataFrame | None = None):
    t, s = ev.t, ev.tiebreak
    base = (ev.df if df is None else df).where(F.col(f"_{a}"))
    cols = [*ev.keys, *extra_keys, t, s] + (["arn"] if "arn" in base.columns else [])
    left = base.select(*cols)
    right = base.select(*ev.keys, *extra_keys, F.col(t).alias("_t2"), F.col(s).alias("_s2"),
                        *([F.col("arn").alias("_arn2")] if "arn" in base.columns else []))
    lb = left.withColumn("_tb", F.explode(F.array(floor_to(t, within), floor_to(t, within) + F.lit(within))))
    rb = right.withColumn("_tb", floor_to("_t2", within))
    joined = lb.join(rb, [*ev.keys, *extra_keys, "_tb"]).drop("_tb")
    return joined.where(_later(t, s, "_t2", "_s2") & (F.col("_t2") - F.col(t) < within))


def combinations(ev: Events, a: str, within: int) -> DataFrame:
    """Every ordered pair of A rows of a key less than ``within`` apart."""
    return _a_pairs(ev, a, within)


def in_succession(ev: Events, df: DataFrame, cols: Sequence[str], n: int) -> DataFrame:
    """Each row of ``df`` that has ``n - 1`` rows of its key after it, with ``cols`` of all ``n`` as arrays."""
    chained = df.withColumns({f"{c}_all": F.array(c) for c in cols})
    for _ in range(n - 1):
        after = ev.next_to(1, [f"{c}_all" for c in cols], "n_", how="inner", df=chained)
        chained = after.withColumns({f"{c}_all": F.concat(F.array(c), f"n_{c}_all") for c in cols}) \
            .drop(*[f"n_{c}_all" for c in cols])
    return chained


def successive(ev: Events, a: str, n: int = 2) -> DataFrame:
    """Every A row with the ``n - 1`` A rows after it, whatever lies between; ``<tiebreak>_all`` lists them."""
    return in_succession(ev, ev.df.where(F.col(f"_{a}")), [ev.tiebreak], n)


def adjacent_pairs(ev: Events, a: str) -> DataFrame:
    """An A row whose very next row is an A row too."""
    pairs = ev.next_to(1, [f"_{a}", ev.tiebreak], "n_", how="inner")
    return pairs.where(F.col(f"_{a}") & F.col(f"n__{a}"))


def runs_until(ev: Events, a: str, stop: str, within: int, at_least: int = 2) -> DataFrame:
    """Runs of ``at_least`` or more A rows with no stop row between their first and
    last and less than ``within`` between them: every start and every length."""
    seg = ev.count_before(stop, "_seg")
    only_a = ev.numbered(seg.where(F.col(f"_{a}")), "arn")
    pairs = _a_pairs(ev, a, within, ["_seg"], only_a)
    n = (F.col("_arn2") - F.col("arn") + 1).cast("int")
    return pairs.withColumn("n", n).where(F.col("n") >= at_least)


def segments(ev: Events, a: str, b: str) -> DataFrame:
    """Rows cut into segments each closed by a B row; per closed segment its
    A rows (first, last, count) and the closing B."""
    seg = ev.count_before(b, "_seg")
    pos = F.struct(F.col(ev.t).alias("t"), F.col(ev.tiebreak).alias("s"))
    isa = F.col(f"_{a}")
    agg = seg.groupBy(*ev.keys, "_seg").agg(
        F.min(F.when(isa, pos)).alias("first_a"), F.max(F.when(isa, pos)).alias("last_a"),
        F.count(F.when(isa, F.lit(1))).alias("n_a"),
        F.max(F.when(F.col(f"_{b}"), pos)).alias("closer"))
    return agg.where(F.col("closer").isNotNull())


def skip_past_last(ev: Events, a: str, b: str) -> DataFrame:
    """One or more A then B, matches never overlapping: one match per B-closed segment with an A."""
    return segments(ev, a, b).where(F.col("n_a") >= 1)


def skip_to_next(ev: Events, a: str, b: str) -> DataFrame:
    """One or more A then B, one match per starting A row: all A rows from it to the first later B.

    Adds the B row as ``closer``, the last A row before it as ``last_a`` and the match's A rows
    as ``n_a``: the A rows counted before the B less those before the starting row.
    """
    pos = F.struct(F.col(ev.t).alias("t"), F.col(ev.tiebreak).alias("s"))
    before = rolling(ev.df, ev.keys, ev.order, [("_before", "count", F.when(F.col(f"_{a}"), F.lit(1))),
                                                ("_last_a", "max", F.when(F.col(f"_{a}"), pos))], inclusive=False)
    f = ev.first_after({"closer": b}, before, carry=["_before", "_last_a"])
    return f.where(F.col(f"_{a}") & F.col("closer").isNotNull()) \
        .withColumns({"last_a": F.col("closer._last_a"), "n_a": F.col("closer._before") - F.col("_before")})


def greedy(ev: Events, a: str, b: str, at_least: int = 2) -> DataFrame:
    """For each A row, the longest run of A rows from it to the next B (at least ``at_least``)."""
    seg = ev.count_before(b, "_seg")
    only_a = ev.numbered(seg.where(F.col(f"_{a}")), "arn")
    per_seg = segments(ev, a, b).select(*ev.keys, "_seg", "last_a", "n_a", "closer")
    first_arn = only_a.groupBy(*ev.keys, "_seg").agg(F.min("arn").alias("_arn0"))
    joined = join_on(join_on(only_a, per_seg, [*ev.keys, "_seg"]), first_arn, [*ev.keys, "_seg"])
    n = (F.col("n_a") - (F.col("arn") - F.col("_arn0"))).cast("int")
    return joined.withColumn("n", n).where(F.col("n") >= at_least)


def optional_then(ev: Events, a: str, b: str) -> DataFrame:
    """Each B alone (``a_s`` null) and, when its previous row is A, also with that A."""
    prev = ev.next_to(-1, [f"_{a}", ev.tiebreak], "p_")
    bs = prev.where(F.col(f"_{b}"))
    alone = bs.select(*ev.keys, F.lit(None).cast("long").alias("a_s"), F.col(ev.tiebreak).alias("b_s"))
    with_a = bs.where(F.col(f"p__{a}")).select(*ev.keys, F.col(f"p_{ev.tiebreak}").alias("a_s"),
                                                F.col(ev.tiebreak).alias("b_s"))
    return alone.unionByName(with_a)


def group_times(ev: Events, a: str, b: str, n: int = 2) -> DataFrame:
    """(A next B) ``n`` times, other rows allowed between the groups: each group with the ``n - 1`` after it."""
    groups = next_is(ev, a, b).select(*ev.keys, ev.t, ev.tiebreak, F.col(f"n_{ev.tiebreak}").alias("b_s"))
    return in_succession(ev, groups, [ev.tiebreak, "b_s"], n)


def next_within(ev: Events, a: str, b: str, within: int) -> DataFrame:
    """A immediately followed by B within ``within``: ``matched``; no next row in time: ``timeout``;
    a next row in time that is not B breaks the match (no row)."""
    pairs = ev.next_to(1, [f"_{b}", ev.tiebreak, ev.t], "n_")
    a_rows = pairs.where(F.col(f"_{a}"))
    in_time = F.col(f"n_{ev.t}").isNotNull() & (F.col(f"n_{ev.t}") - F.col(ev.t) < within)
    status = F.when(in_time & F.col(f"n__{b}"), "matched").when(~in_time, "timeout")
    b_s = F.when(in_time, F.col(f"n_{ev.tiebreak}"))
    return a_rows.withColumn("status", F.when(F.col(f"n_{ev.t}").isNull(), "timeout").otherwise(status)) \
        .withColumn("b_s", b_s).where(F.col("status").isNotNull())


def times(ev: Events, a: str, n: int, m: int | None = None, consecutive: bool = False) -> DataFrame:
    """Runs of ``n`` to ``m`` successive A rows (``m`` defaults to ``n``).

    Without ``consecutive`` other rows may lie between the A rows; with it
    the A rows must be adjacent.  Each row is copied to the up to ``m`` runs
    it can belong to (keyed by the run's first position) and the copies are
    aggregated, so one shuffle serves every length.  Returns the key, the
    run's ``seqs`` (tiebreak values in order) and its length ``n``.
    """
    m = n if m is None else m
    base = ev.df if consecutive else ev.df.where(F.col(f"_{a}"))
    numbered = ev.numbered(base, "pos")
    flag = F.col(f"_{a}")
    copies = numbered.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(m - 1)))) \
        .withColumn("_start", F.col("pos") - F.col("_k")).where(F.col("_start") >= 1)
    runs = copies.groupBy(*ev.keys, "_start").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_k"), F.col(ev.tiebreak).alias("s"), flag.alias("a"))))
        .alias("_rows"))
    # the run is usable up to its first non-A row (only possible when consecutive)
    bad = F.filter("_rows", lambda r: ~r["a"])
    usable = F.when(F.size(bad) > 0, bad[0]["_k"]).otherwise(F.size("_rows"))
    ok = runs.where(F.element_at("_rows", 1)["_k"] == 0).withColumn("_usable", usable)
    lengths = ok.withColumn("n", F.explode(F.sequence(F.lit(n), F.lit(m))))
    out = lengths.where(F.col("n") <= F.col("_usable"))
    return out.select(*ev.keys, F.transform(F.slice("_rows", 1, F.col("n")), lambda r: r["s"]).alias("seqs"),
                      F.col("n").cast("int").alias("n"))
