"""Fault injection that simulates an application crash at a chosen commit."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from chargelens.sources.store import Transaction


@contextmanager
def stopped_at(
    is_due: Callable[[dict], bool], committed: bool = False
) -> Iterator[None]:
    """Inject a failure at the commit whose ``notes`` satisfy ``is_due`` and expect the block to raise.

    The failure occurs just after the commit if ``committed`` is true, otherwise just before it.
    """
    original_commit = Transaction.commit

    def commit_with_failure(transaction: Transaction) -> None:
        should_fail = is_due(transaction.notes)
        if committed or not should_fail:
            original_commit(transaction)
        if should_fail:
            raise RuntimeError("Stopped by the test")

    with patch.object(Transaction, "commit", commit_with_failure):
        with pytest.raises(Exception, match="Stopped by the test"):
            yield
