"""Fault injection for recovery tests. Each failure is scoped to one directory, so other jobs can run concurrently."""

import itertools
from contextlib import contextmanager
from unittest import mock

from pyspark.errors import StreamingQueryException

from ringlake.sources.tables import BatchTable, Table

_FAILURE_MESSAGE = "stopped by the test"
_changes_until_failure = {}


class InjectedFailure(Exception):
    pass


@contextmanager
def allowing_stops():
    """Enable `run_with_failure_after` and `run_with_restarts` by patching `mark`, the last step of every table write."""
    original_mark = Table.mark

    def mark_and_maybe_fail(table, *args):
        original_mark(table, *args)
        for directory, countdown in list(_changes_until_failure.items()):
            if f"{table.path}/".startswith(f"{directory}/") and next(countdown) <= 1:
                raise InjectedFailure(_FAILURE_MESSAGE)

    with mock.patch.object(Table, "mark", mark_and_maybe_fail), mock.patch.object(
        BatchTable, "mark", mark_and_maybe_fail
    ):
        yield


def run_with_failure_after(num_commits, directory, job):
    """Run `job`, injecting a failure after `num_commits` commits under `directory`. Return (failed, result)."""
    _changes_until_failure[directory] = itertools.count(num_commits, -1)
    try:
        return False, job()
    except (InjectedFailure, StreamingQueryException) as error:
        if _FAILURE_MESSAGE not in str(error):
            raise
        return True, None
    finally:
        del _changes_until_failure[directory]


def run_with_restarts(directory, job):
    """Inject a failure after every commit and restart `job` until it succeeds.

    The job can only succeed if it resumes without repeating completed steps.
    """
    for attempt in range(40):
        failed, result = run_with_failure_after(1, directory, job)
        if not failed:
            assert attempt, "The job finished no step."
            return result
    raise AssertionError("The job makes no progress.")
