"""CSV reading and writing: awkward text, missing-value tokens, file order, types."""

from __future__ import annotations

import math
import os

from tessera.plans import country


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_required_columns_checked_on_header(spark, out_dir):
    folder = os.path.join(out_dir, "areas")
    _write(folder, "x.csv", "population,GDP,surface_area\n1,2,3\n")
    import pytest

    with pytest.raises(KeyError):
        country.read_area_csv(spark, folder)
