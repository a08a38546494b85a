"""Fault injection helpers that simulate a cluster failure at a chosen write."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from feverline.sources.folders import Folder

_MESSAGE = "Stopped by the test"
_create_text = Folder.create_text

# Maps each version directory with an injected failure to whether the version file is written before failing.
_stops: dict[str, bool] = {}


def create_text_or_stop(folder: Folder, name: str, text: str) -> None:
    """Replace ``Folder.create_text`` in tests, raising if a failure is registered for the folder."""
    if _stops.get(folder.path, True):
        _create_text(folder, name, text)
    if folder.path in _stops:
        raise RuntimeError(_MESSAGE)


@contextmanager
def stopped_at(table_path, committed: bool = False):
    """Inject a failure into the block's first write to the table and assert that it is raised.

    The failure occurs after the data files are written: before the commit, or just after it if ``committed`` is true.
    """
    _stops[f"{table_path}.log/versions"] = committed
    try:
        with pytest.raises(Exception, match=_MESSAGE):
            yield
    finally:
        del _stops[f"{table_path}.log/versions"]


@contextmanager
def stopped_at_move(number: int):
    """Inject a failure before the rename with zero-based index ``number`` and assert that it is raised."""
    rename_counter = count()
    original_rename = Folder._rename

    def rename_or_fail(folder: Folder, source: str, target: str) -> None:
        if next(rename_counter) == number:
            raise RuntimeError(_MESSAGE)
        original_rename(folder, source, target)

    with patch.object(Folder, "_rename", rename_or_fail), pytest.raises(
        RuntimeError, match=_MESSAGE
    ):
        yield
