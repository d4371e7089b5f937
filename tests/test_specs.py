"""Tests that each job with a SQL spec matches the result of running that spec on DuckDB."""

import pytest

from tests.support import assert_matches_spec
from wattmill.catalog import JOBS
from wattmill.specs import has_spec

JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
@pytest.mark.parametrize("tables", ["sample", "rough_sample", "empty_sample"])
def test_job_matches_sql_spec(
    side_by_side, sample, rough_sample, empty_sample, tables, name
):
    data_dirs = {
        "sample": sample,
        "rough_sample": rough_sample,
        "empty_sample": empty_sample,
    }

    def check(spark, tables, name):
        assert_matches_spec(
            JOBS[name](spark, data_dirs[tables]), data_dirs[tables], name
        )

    side_by_side(check)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SPECS])
def test_job_without_spec_handles_empty_tables(side_by_side, empty_sample, name):
    expected_counts = {"grid_loss_study_run": 3, "meter_detection_rate": 1}

    def check(spark, name):
        assert len(JOBS[name](spark, empty_sample).collect()) == expected_counts.get(
            name, 0
        )

    side_by_side(check)
