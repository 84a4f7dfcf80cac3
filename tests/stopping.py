"""Fault injection helpers that crash a job just before or after it publishes a release."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from termloom.sinks.filesystem import Folder


class Stop(Exception):
    """Raised to simulate a node failure."""


@contextmanager
def _crash_at_release(release_no: int, is_published: bool) -> Iterator[None]:
    original_move = Folder.move

    def move_or_crash(folder: Folder, source: str, target: str) -> None:
        should_crash = target.endswith(f"{release_no:09d}.json")
        if is_published or not should_crash:
            original_move(folder, source, target)
        if should_crash:
            raise Stop

    with patch.object(Folder, "move", move_or_crash):
        yield


def crash_before_publishing(release_no: int):
    """Simulate a crash after all files of a release are written, but before it is published."""
    return _crash_at_release(release_no, is_published=False)


def crash_after_publishing(release_no: int):
    """Simulate a crash right after a release is published, before a streaming query can commit the batch."""
    return _crash_at_release(release_no, is_published=True)
