"""Fault injection that crashes a job after a table is written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from halfstar.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_commit(table: str = "", after: int = 0) -> Iterator[None]:
    """Allow ``after`` commit markers with ``/table`` in their path, then raise `SimulatedCrash` instead of creating more."""
    create_marker = files.create_marker
    marker_counter = count()

    def create_marker_or_crash(spark, path: str) -> None:
        if f"/{table}" in path and next(marker_counter) >= after:
            raise SimulatedCrash(path)
        create_marker(spark, path)

    with patch.object(files, "create_marker", create_marker_or_crash):
        yield
