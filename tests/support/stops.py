"""Fault injection for interrupting a job at a given step of a table commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from citelake.sources.filesystem import Journal
from citelake.sources.tables import Table

COMMIT_STEPS = {
    "write": (Table, "_write"),
    "publish": (Journal, "append"),
    "tidy": (Table, "_remove_own_leftovers"),
}


@contextmanager
def stopped(step: str, folder: str = "") -> Iterator[None]:
    """Inject and expect a ``KeyboardInterrupt`` just before ``step`` in the first table whose path contains ``folder``."""
    target_class, method_name = COMMIT_STEPS[step]
    original_method = getattr(target_class, method_name)

    def interrupt_on_match(target: Table | Journal, *args: object) -> object:
        if folder in (target.path if target_class is Table else target.folder):
            raise KeyboardInterrupt
        return original_method(target, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(target_class, method_name, interrupt_on_match)
        yield
