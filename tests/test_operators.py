"""Operator properties: exact quantiles, consecutive numbering, top-k per group."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from domusight.operators.numbering import consecutive_index
from domusight.operators.quantiles import exact_quantiles
from domusight.operators.ranking import top_k_per_group

groups = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50))),
                  min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(groups)
def test_quantiles_equal_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.n, r.q1, r.med, r.q3) for r in
           exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, count_name="n").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vs = [v for gg, v in rows if gg == g and v is not None]
        if vs:
            want[g] = (len(vs), *(float(np.quantile(vs, q)) for q in (0.25, 0.5, 0.75)))
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0]
        assert np.allclose(got[g][1:], want[g][1:])


def test_consecutive_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 7).withColumn("k", F.col("id") * 3 % 1000)
    out = consecutive_index(df, [F.col("k"), F.col("id")], "n", start=10, buckets=6).collect()
    order = sorted(out, key=lambda r: (r.k, r.id))
    assert [r.n for r in order] == list(range(10, 10 + len(out)))


def test_top_k_per_group_keeps_k_best(spark):
    df = spark.createDataFrame([(g, i) for g in range(4) for i in range(g * 3)], "g int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect()
    want = [(g, v) for g in range(4) for v in sorted(range(g * 3), reverse=True)[:2]]
    assert sorted((r.g, r.v) for r in got) == sorted(want)


def test_previous_row_matches_window_lag_with_a_hot_key(spark):
    from pyspark.sql import Window

    from domusight.operators.sequence import with_previous

    rows = [(0, t, t % 3) for t in range(400)] + [(k, t, (k + t) % 2) for k in range(1, 40) for t in range(k % 4)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = sorted(tuple(r) for r in with_previous(df, ["k"], "t", ["v"], buckets=7).collect())
    w = Window.partitionBy("k").orderBy("t")
    want = sorted(tuple(r) for r in df.select("*", F.lag("t").over(w), F.lag("v").over(w)).collect())
    assert got == want


def test_running_sum_splits_a_hot_group_correctly(spark):
    from domusight.operators.sequence import running_sum

    rows = [("hot", i, 1 + i % 3) for i in range(900)] + [(f"g{j}", i, 2) for j in range(30) for i in range(j % 5 + 1)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r.g, r.o): (r.upto, r.total) for r in running_sum(df, ["g"], "o", "v", "upto", total="total", buckets=8).collect()}
    want = {}
    for g in {g for g, _, _ in rows}:
        acc = 0
        mine = sorted((o, v) for gg, o, v in rows if gg == g)
        total = sum(v for _, v in mine)
        for o, v in mine:
            acc += v
            want[(g, o)] = (acc, total)
    assert got == want
    sliced = df.repartitionByRange(8, "g", "o").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sliced) < 900
