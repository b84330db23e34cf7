"""Every job with expected-result SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import pytest

from salesmart import runs
from salesmart.expected_sql import expected_sql, names

from compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_expected_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    result = getattr(runs, name)(spark, folder)
    assert_same(result, duck(folder), expected_sql(name))
