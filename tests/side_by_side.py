"""Pytest plugin that runs Spark tests concurrently, since jobs on small inputs are mostly idle.

A test is eligible if it depends only on its parameters, its own ``spark`` session, its own
``tmp_path`` and the fixtures in ``SHARED_FIXTURES``. All other tests run serially afterwards.
"""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

SHARED_FIXTURES = {"sample_dir", "awkward_dir", "empty_dir", "data_dirs", "crash_after"}


class ConcurrentTestRunner:
    def __init__(self, threads: int) -> None:
        self._pool = ThreadPoolExecutor(threads)
        self._outcomes: dict[pytest.Item, Future] = {}

    def pytest_collection_modifyitems(self, items: list[pytest.Function]) -> None:
        items.sort(key=lambda test: not _can_run_concurrently(test))

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem: pytest.Function) -> bool | None:
        if not _can_run_concurrently(pyfuncitem):
            return None
        if not self._outcomes:
            for test in filter(_can_run_concurrently, pyfuncitem.session.items):
                # Fixture errors suppressed here recur, and are reported, in the test's own setup.
                with suppress(Exception):
                    self._outcomes[test] = self._start(
                        test, pyfuncitem.funcargs["request"]
                    )
        self._outcomes[pyfuncitem].result()
        return True

    def stop(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _start(self, test: pytest.Function, request: pytest.FixtureRequest) -> Future:
        def resolve_fixture(fixture_name: str) -> object:
            if fixture_name == "spark":
                return request.getfixturevalue("application").newSession()
            if fixture_name == "tmp_path":
                return request.getfixturevalue("tmp_path_factory").mktemp("test")
            return request.getfixturevalue(fixture_name)

        fixtures = {name: resolve_fixture(name) for name in _fixtures(test)}
        return self._pool.submit(test.function, **_parameters(test), **fixtures)


def _parameters(test: pytest.Function) -> dict[str, object]:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _fixtures(test: pytest.Function) -> set[str]:
    return inspect.signature(test.function).parameters.keys() - _parameters(test).keys()


def _can_run_concurrently(test: pytest.Function) -> bool:
    return {"spark"} <= _fixtures(test) <= {"spark", "tmp_path", *SHARED_FIXTURES}
