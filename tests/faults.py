"""Fault injection for failing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from churnmart import TableStore


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure between writing and committing `table`, and assert that the block raises."""
    original_write = TableStore._write

    def fail_for_table(store: TableStore, name: str, *args: object) -> None:
        original_write(store, name, *args)
        if name == table:
            raise OSError("stopped by the test")

    with mock.patch.object(TableStore, "_write", fail_for_table):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
