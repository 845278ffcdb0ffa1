"""Run slow parametrized test cases concurrently, since a single small Spark job leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def started_ahead(request, parameter, check):
    """Submit `check` for each value of `parameter` in the module's selected tests and yield futures keyed by value."""
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    cases = [
        test.callspec.params[parameter]
        for test in tests
        if parameter in test.callspec.params
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(check, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
