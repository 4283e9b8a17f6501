"""Column expressions shared by every operator.

These are plain Spark SQL expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from tessera.functions.arith import finite_or_null, nan_to_null, safe_divide

__all__ = ["finite_or_null", "nan_to_null", "safe_divide"]
