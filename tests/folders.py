"""Where the test table sets live."""

import os

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one of the test table sets (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(TEST_DATA_DIR, name)
