"""Fault injection for testing job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def failing_at(function: str) -> Iterator[None]:
    """Patch ``function`` (a dotted path) to raise an error, and assert that the enclosed block fails with it."""
    with patch(function, side_effect=OSError("power cut")), pytest.raises(
        Exception, match="power cut"
    ):
        yield
