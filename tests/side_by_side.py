"""Run the cases of a parametrised test concurrently.

Jobs on tiny tables spend most of their time waiting on Spark's scheduler, not computing.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 5


class ParallelCaseRunner:
    """Run all selected cases of a test on its first call, then report each case's cached outcome."""

    def __init__(self):
        self._outcomes: dict[Callable, dict[str, Future]] = {}

    def run(
        self, request: pytest.FixtureRequest, check: Callable[[str], None], name: str
    ) -> None:
        test_func = request.function
        if test_func not in self._outcomes:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            case_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(THREADS) as pool:
                self._outcomes[test_func] = {
                    case_name: pool.submit(check, case_name) for case_name in case_names
                }
        self._outcomes[test_func][name].result()
