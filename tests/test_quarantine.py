"""The quarantine job's statuses, outputs and gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tessera.plans.quarantine import judged_lines

COLUMNS = "seq long, index_name string, trade_date string, open_px double, high_px double, low_px double, close_px double, note string"

# Made-up export lines, one for each way a line can go.
LINES = [
    (1, "A", "2024-01-03", 3.0, 3.0, 3.0, 3.0, "sound, out of order"),
    (2, "A", "2024-01-01", 1.0, None, 1.0, 1.0, "no high yet"),
    (3, "A", "2024-01-02", 2.0, 2.0, 2.0, 2.0, "replaced by 8"),
    (4, None, "2024-01-02", -1.0, 2.0, 2.0, 2.0, "no name comes before the bad price"),
    (5, "A", None, 2.0, 2.0, 2.0, 2.0, "no date"),
    (6, "A", "2024-01-02", 2.0, 2.0, -2.0, 2.0, "negative, replaces nothing"),
    (7, "A", "2024-01-04", None, 4.0, None, 4.5, "takes prices of the 3rd"),
    (8, "A", "2024-01-02", 2.0, 2.5, 2.0, 2.5, "sound"),
    (9, "B", "2024-01-02", None, None, None, None, "nothing to take"),
]
STATUS = {1: "released", 2: "incomplete", 3: "superseded", 4: "missing_key", 5: "missing_key", 6: "negative_price", 7: "released", 8: "released", 9: "incomplete"}


def test_order_in_the_file_matters_only_between_equal_keys(spark):
    bars = spark.createDataFrame(LINES, COLUMNS)
    moved = bars.withColumn("seq", F.when(F.col("seq") == 1, 100).otherwise(F.col("seq")))
    a, b = ({(r.index_name, r.trade_date, r.note): (r.status, r.daily_return) for r in judged_lines(d).collect()} for d in (bars, moved))
    assert a == b
