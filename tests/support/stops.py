"""Fault injection for failing a job between table writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tapeloom.sources.table import Table


@contextmanager
def stopped_at(table: Table, after_write: bool) -> Iterator[None]:
    """Inject a failure just before or after a write to `table`. The block must run a job that triggers it."""
    original_write = Table._write

    def failing_write(target: Table, df, kind):
        if target.path != table.path:
            return original_write(target, df, kind)
        if after_write:
            original_write(target, df, kind)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield
