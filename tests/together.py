"""Helpers for running independent checks concurrently, since small sequential Spark jobs leave most cores idle."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

_MAX_WORKERS = 6


def run_cases_concurrently(
    check: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run `check` on each case in a thread pool and return completed futures, keyed by case, with any exceptions."""
    with ThreadPoolExecutor(_MAX_WORKERS) as executor:
        return {case: executor.submit(check, case) for case in cases}


def on_every_landing(check: Callable) -> Callable:
    """Create a test that runs `check(spark, landing)` on the sample, messy and empty landing folders."""

    def test(spark, landings):
        for future in run_cases_concurrently(
            lambda landing: check(spark, landing), landings.values()
        ).values():
            future.result()

    return test
