"""Tests for scratch table cleanup on job exit. The suite applies the same check to every job it runs that writes output."""

import pytest

from tallybin.sources.storage import materialize, releases_scratch
from tests.support import leaving_no_scratch


def test_scratch_table_leaks_unless_job_releases_it(spark):
    def job(session):
        materialize(session.range(1))

    with leaving_no_scratch(spark):
        releases_scratch(job)(spark)
    with pytest.raises(AssertionError, match="1 scratch"), leaving_no_scratch(spark):
        job(spark)
