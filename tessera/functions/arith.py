"""Division and missing-value arithmetic with the semantics the jobs rely on.

Spark 4 runs with ANSI mode on, where ``x / 0`` raises ``DIVIDE_BY_ZERO`` and
``try_divide`` turns every zero denominator into ``NULL``. The cleaning jobs
need the floating-point rule instead:

* ``x / 0`` is ``+infinity`` or ``-infinity`` by the sign of ``x``,
* ``0 / 0`` is ``NULL`` (a gap, never NaN),
* a ``NULL`` on either side gives ``NULL``.

NaN never survives an operator: it is folded into ``NULL`` so that every gap
looks the same to the quality checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Return ``c`` with NaN replaced by ``NULL``."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """Return ``c`` when it is a finite number, else ``NULL`` (NaN and +/-inf)."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(POS_INF)), c)


def safe_divide(num: Column | str, den: Column | str, on_zero: str = "inf") -> Column:
    """Divide two double columns with the jobs' zero rule.

    ``on_zero="inf"`` gives signed infinity for ``x / 0`` and ``NULL`` for
    ``0 / 0``; ``on_zero="null"`` gives ``NULL`` for every zero denominator.
    NaN results (``inf / inf``) become ``NULL``.
    """
    num = _col(num).cast("double")
    den = _col(den).cast("double")
    if on_zero == "inf":
        zero_case = (
            F.when(num > 0, F.lit(POS_INF))
            .when(num < 0, F.lit(NEG_INF))
        )
    elif on_zero == "null":
        zero_case = F.lit(None).cast("double")
    else:
        raise ValueError(f"on_zero must be 'inf' or 'null', got {on_zero!r}")
    quotient = F.when(den == 0, zero_case).otherwise(num / den)
    return nan_to_null(quotient)


def ratio_minus_one(num: Column | str, den: Column | str) -> Column:
    """``num / den - 1`` with the zero rule, the form percentage changes use."""
    return safe_divide(num, den) - F.lit(1.0)
