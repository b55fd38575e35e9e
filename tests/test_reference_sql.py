"""Every job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import os

import pytest

from perpflow import jobs
from perpflow.plans import reference_sql, reference_sql_names

from .compare import assert_same_rows, duck
from .conftest import data_folder

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name):
    folder = data_folder("sf0.01")
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, duck(folder, reference_sql(name)))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    """Nulls, repeated pages and repeated state rows give the same answers as the SQL."""
    folder = data_folder("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, duck(folder, reference_sql(name)))


def test_matrix_plans_agree(spark):
    folder = data_folder("sf0.01")
    expected = jobs.feature_matrix(spark, folder).toPandas()
    assert_same_rows(jobs.feature_matrix_joins(spark, folder), expected)
