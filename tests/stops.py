"""Fault injection helpers that simulate a job crash at a chosen table write."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from rooftree.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised by a patched write method to simulate a job crash."""


@contextmanager
def _inject_write_failure(
    table: str, methods: tuple[str, ...], write_first: bool
) -> Iterator[None]:
    def wrap_write(write: Callable) -> Callable:
        def write_or_crash(warehouse: Warehouse, name: str, *args):
            if name != table:
                return write(warehouse, name, *args)
            if write_first:
                write(warehouse, name, *args)
            raise SimulatedCrash(f"stopped at {table}")

        return write_or_crash

    with pytest.MonkeyPatch.context() as patch:
        for method in methods or ("append",):
            patch.setattr(Warehouse, method, wrap_write(getattr(Warehouse, method)))
        yield


def crash_before_write(table: str, *methods: str):
    """Return a context manager in which `methods` (default: `append`) raise before writing anything to `table`."""
    return _inject_write_failure(table, methods, write_first=False)


def crash_after_write(table: str, *methods: str):
    """Return a context manager in which `methods` (default: `append`) raise right after writing to `table`."""
    return _inject_write_failure(table, methods, write_first=True)
