"""Exact order statistics, distributed ranks and RFM scores against
brute-force computations on small inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from oracle import assert_same_rows
from saleslens.operators import rfm
from saleslens.operators.cleaning import over_cleaned_lines
from saleslens.operators.ranking import competition_rank, exact_medians, row_position
from saleslens.operators.rfm import RFM_METRICS_SQL, RFM_SCORES_SQL
from saleslens.plans.staging import cleaned_lines


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 25001])
def test_exact_median_matches_numpy(spark, n):
    rng = random.Random(n)
    # Skewed values with many repeats and one hot value.
    vals = [rng.choice([rng.expovariate(0.01), 42.0, float(rng.randint(0, 9))]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = exact_medians(df, ["x"])["x"]
    assert got == pytest.approx(float(np.median(vals)), rel=0, abs=0)


def test_exact_median_small_buckets(spark):
    from saleslens.operators.ranking import exact_order_statistics

    vals = [float(i % 997) * 1.5 for i in range(30000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    sizes, found = exact_order_statistics(df, ["x"], lambda n: [1, n // 3, n], buckets=16,
                                          direct_limit=50)
    s = sorted(vals)
    assert found["x"] == {1: s[0], len(s) // 3: s[len(s) // 3 - 1], len(s): s[-1]}


def _bins(ranks, n):
    return [1 if n <= 1 else max(1, math.ceil(5 * (r - 1) / (n - 1))) for r in ranks]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_competition_rank_with_ties(spark, parts):
    rng = random.Random(parts)
    vals = [rng.randint(0, 20) for _ in range(500)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    ranked, n = competition_rank(df, "v", "r", partitions=parts)
    got = {row.id: row.r for row in ranked.collect()}
    nonnull = [v for v in vals if v is not None]
    assert n == len(nonnull)
    for i, v in enumerate(vals):
        expect = None if v is None else 1 + sum(1 for w in nonnull if w < v)
        assert got[i] == expect


@pytest.mark.parametrize("parts", [2, 5])
def test_row_position_total_order(spark, parts):
    rows = [(f"C{i:04d}", i % 4) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id string, frequency int")
    ranked, n = row_position(df, ["frequency", "customer_id"], "pos", partitions=parts)
    expect = {c: k + 1 for k, (c, _f) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert n == 300
    assert {r.customer_id: r.pos for r in ranked.collect()} == expect


def test_quintiles_of_seven_distinct(spark):
    df = spark.createDataFrame([(f"c{i}", i, 1, float(i)) for i in range(1, 8)],
                               "customer_id string, recency int, frequency bigint, monetary double")
    r = {x.customer_id: x.r_score for x in rfm.recency_score(df).collect()}
    assert [r[f"c{i}"] for i in range(1, 8)] == [5, 5, 4, 3, 2, 1, 1]
    m = {x.customer_id: x.m_score for x in rfm.monetary_score(df).collect()}
    assert [m[f"c{i}"] for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]


def test_frequency_ties_split_by_id(spark):
    df = spark.createDataFrame([(c, 1, 1, 1.0) for c in "EDCBA"],
                               "customer_id string, recency int, frequency bigint, monetary double")
    f = {x.customer_id: x.f_score for x in rfm.frequency_score(df).collect()}
    assert [f[c] for c in "ABCDE"] == [1, 2, 3, 4, 5]


def test_segment_rule_counts(spark):
    rows = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(rows, "r_score int, f_score int, m_score int")
    counts = {x.s: x.n for x in df.select(rfm.segment_label().alias("s")).groupBy("s")
              .count().withColumnRenamed("count", "n").collect()}
    assert counts == {"Champions": 8, "Loyal Customers": 22, "Promising": 28, "At Risk": 18,
                      "Hibernating": 20, "Need Attention": 29}


def test_rfm_metrics_match_statement(spark, odd_dir):
    assert_same_rows(rfm.rfm_metrics(cleaned_lines(spark, odd_dir)), odd_dir,
                     over_cleaned_lines(RFM_METRICS_SQL))


def test_scores_match_rank_rule(spark, small_dir):
    seg = rfm.rfm_segments(cleaned_lines(spark, small_dir)).drop("rfm_segment")
    assert_same_rows(seg, small_dir, over_cleaned_lines(RFM_SCORES_SQL))


def test_segment_counts_add_up(spark, small_dir):
    seg = rfm.rfm_segments(cleaned_lines(spark, small_dir))
    counts = rfm.rfm_segment_counts(seg).collect()
    assert sum(r.customers for r in counts) == seg.count()


def test_approx_scores_within_one(spark, small_dir):
    lines = cleaned_lines(spark, small_dir)
    exact = {r.customer_id: r for r in rfm.rfm_segments(lines).collect()}
    approx = rfm.approx_rfm_scores(lines).collect()
    assert len(approx) == len(exact)
    for a in approx:
        e = exact[a.customer_id]
        for s in ("r_score", "f_score", "m_score"):
            assert abs(getattr(a, s) - getattr(e, s)) <= 1
