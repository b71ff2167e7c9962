"""Ranks inside groups against sorting, and segments over time against scoring
each year's lines alone. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from saleslens.operators import rfm
from saleslens.operators.ranking import rank_within_groups


def test_ranks_within_groups(spark):
    rng = random.Random(4)
    # One large group with very frequent values, and many small ones.
    rows = [(i, 0 if i < 400 else i % 30, float(rng.choice([1, 1, 1, 2, 3, i]))) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, grp int, value double").repartition(5)
    found = rank_within_groups(df, ["grp"], ["value"], ["id"]).collect()
    of = {g: [v for _, k, v in rows if k == g] for g in {r[1] for r in rows}}
    assert {(r["id"], r["rank"], r["group_size"]) for r in found} == {
        (i, 1 + sum(x < v for x in of[g]), len(of[g])) for i, g, v in rows}
    assert len(found) == len(rows)
    assert rank_within_groups(df.limit(0), ["grp"], ["value"], ["id"]).count() == 0


def _lines(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, order_id string, order_date date, sales double")


def test_transitions_match_each_year_alone(spark):
    rng = random.Random(9)
    day = lambda year: datetime.date(year, rng.randint(1, 12), rng.randint(1, 28))
    rows = [(f"c{rng.randint(0, 40)}", f"o{rng.randint(0, 150)}", day(rng.choice([2019, 2020, 2022, 2023])),
             rng.choice([5.5, 7.25, None, 100.0])) for _ in range(300)]
    rows += [("c1", "o1", None, 1e6), ("only undated", "o2", None, 3.0), ("c2", None, day(2020), 2.0)]
    lines = _lines(spark, rows)
    years = [2019, 2020, 2022, 2023]
    alone = {y: {r.customer_id: r.rfm_segment for r in
                 rfm.rfm_segments(lines.where(f"order_date < '{y + 1}-01-01'")).collect()} for y in years}
    expected = Counter((a, b, s, alone[b][c]) for a, b in zip(years, years[1:]) for c, s in alone[a].items())
    found = {tuple(r)[:4]: r.customers for r in rfm.rfm_segment_transitions(lines).collect()}
    assert found == expected


def test_one_year_has_no_transition(spark):
    day = datetime.date(2024, 5, 1)
    assert rfm.rfm_segment_transitions(_lines(spark, [("a", "o", day, 1.0)])).count() == 0
    assert rfm.rfm_segment_transitions(_lines(spark, [("a", "o", None, 1.0)])).count() == 0
