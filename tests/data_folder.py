"""Where the tests find their tables."""

import os

# Folder holding the scale-factor folders (sf0.001, sf0.01, sf0.1).
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(DATA_ROOT, name)
