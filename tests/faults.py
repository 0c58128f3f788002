"""Fault injection for failing jobs at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from ludolake.sources import files

_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_while_writing(path_part: str) -> Iterator[None]:
    """Inject and expect a failure after a table's data is written but before its manifest is."""
    create_text = files.create_text

    def create_or_fail(spark, path: str, text: str) -> None:
        if path_part in path:
            raise OSError(_FAULT_MESSAGE)
        create_text(spark, path, text)

    with patch.object(files, "create_text", create_or_fail), pytest.raises(
        match=_FAULT_MESSAGE
    ):
        yield
