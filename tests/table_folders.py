"""Which folders of the test data the comparisons run over."""

from __future__ import annotations

import os


def data_folders(names=("sf0.001", "odd")) -> list[str]:
    base = os.environ["TEST_DATA_DIR"]
    return [n for n in names if os.path.isdir(os.path.join(base, n))]
