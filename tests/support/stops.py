"""Fault injection that simulates a process crash at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from newsloom.sources.files import Folder
from newsloom.sources.tables import AppendTable

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(table: AppendTable, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the first batch is committed to ``table``; expect the block to raise."""
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, staged: str, name: str) -> None:
        is_target = folder.path == table.folder.path
        if after_commit or not is_target:
            original_publish(folder, staged, name)
        if is_target:
            raise OSError(_INJECTED_FAILURE_MESSAGE)

    with patch.object(Folder, "publish", publish_or_fail), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
