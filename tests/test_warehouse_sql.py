"""Every warehouse relation equals its reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from blotter.plans import jobs
from blotter.plans.sql import reference_sql
from compare import assert_same_rows, duck
from inputs import data_dir

RELATIONS = [
    "stg_crimes", "fct_crimes", "dim_date", "dim_month",
    "dim_crime_type", "dim_crime_category", "dim_location", "dim_location_type", "dim_block",
    "dim_community_area", "fct_monthly_crime_types", "crime_type_month_grid",
    "fct_monthly_area_crimes", "fct_hourly_crime_profile",
    "fct_block_location_profile",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", RELATIONS)
def test_relation_matches_reference_sql(spark, folder, name):
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder), reference_sql(name))
