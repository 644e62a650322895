"""Where the tests find their input tables."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """The folder of the tables of one scale under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
