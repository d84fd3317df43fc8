"""Helpers for testing job output against hand-computed expected rows."""

from collections.abc import Callable
from typing import NamedTuple

import pytest

from musterbook.jobs import discover_jobs
from tests.compare import assert_same_rows
from tests.landing import Landing
from tests.together import run_cases_concurrently


class ExpectedRows(NamedTuple):
    """The complete expected output of a job after applying the optional `where` filter."""

    rows: list[tuple]
    where: str = "true"


def make_example_tests(
    build_landing: Callable[[], Landing], expected: dict[str, ExpectedRows]
) -> Callable:
    """Create a test parametrized by job name. The jobs run concurrently against a shared landing folder."""
    futures = {}

    @pytest.mark.parametrize("job", expected)
    def test(spark, tmp_path, job):
        def check_job(job_name: str) -> None:
            assert_same_rows(
                discover_jobs()[job_name](spark, landing_path).filter(
                    expected[job_name].where
                ),
                expected[job_name].rows,
            )

        if not futures:
            landing_path = build_landing().write(tmp_path)
            futures.update(run_cases_concurrently(check_job, expected))
        futures[job].result()

    return test
