"""Every job with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import jobs
from ledgerline.plans.reference_sql import enriched_sql, reference_sql
from oracle import duck_connection, mismatches

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, duck, name):
    result = getattr(jobs, name)(spark, sf001)
    assert mismatches(result, duck, reference_sql()[name]) == []


@pytest.fixture(scope="module")
def odd(data_dir):
    path = f"{data_dir}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path, duck_connection(path)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    root, con = odd
    assert mismatches(getattr(jobs, name)(spark, root), con, reference_sql()[name]) == []


@pytest.mark.parametrize("name", sorted(enriched_sql()))
def test_enriched_lines_match_reference_sql(spark, sf001, duck, name):
    sql, open_id = enriched_sql()[name]
    result = getattr(jobs, name)(spark, sf001)
    assert result.select(open_id).distinct().count() == result.count()
    assert mismatches(result.drop(open_id), duck, sql) == []
