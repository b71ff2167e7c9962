"""Slice figures with no selection and raw-table counts against DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from saleslens.operators import cleaning, slices
from saleslens.operators.cleaning import over_cleaned_lines
from saleslens.operators.profiling import COUNT_DUPLICATES_SQL
from saleslens.operators.slices import SLICE_SQL
from saleslens.plans.staging import cleaned_lines
from saleslens.sources.tables import read_order_lines


@pytest.mark.parametrize("name", sorted(SLICE_SQL))
def test_slice_matches_statement(spark, odd_dir, name):
    lines = cleaned_lines(spark, odd_dir)
    if name in ("filter_options",):
        df = slices.filter_options(lines)
    else:
        df = getattr(slices, name)(slices.filter_sales(lines))
    assert_same_rows(df, odd_dir, over_cleaned_lines(SLICE_SQL[name]), rel=1e-9)


def test_count_duplicates_matches_statement(spark, odd_dir):
    assert_same_rows(cleaning.count_duplicates(read_order_lines(spark, odd_dir)), odd_dir,
                     COUNT_DUPLICATES_SQL)
