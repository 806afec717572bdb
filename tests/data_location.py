"""Where the stored test tables are: the folder that TEST_DATA_DIR names."""

from __future__ import annotations

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)
