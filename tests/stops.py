"""Fault injection for failing a job immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from threadmood.sources.commits import CommitLog


@contextmanager
def stopped_at(
    folder: str, tag: str | None = None, committed: bool = False
) -> Iterator[None]:
    """Inject a failure at a commit in the named folder and assert that the block raises it."""
    original_commit = CommitLog.commit

    def failing_commit(log: CommitLog, commit_tag: str, record: dict) -> None:
        should_fail = log.folder.endswith(f"/{folder}") and tag in (None, commit_tag)
        if committed or not should_fail:
            original_commit(log, commit_tag, record)
        if should_fail:
            raise RuntimeError("planned stop")

    with patch.object(CommitLog, "commit", failing_commit):
        with pytest.raises(Exception, match="planned stop"):
            yield
