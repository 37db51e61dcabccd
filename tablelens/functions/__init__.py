"""Column-expression helpers: missing values, right-closed bins and literal token splitting.

All helpers return ``pyspark.sql.Column`` expressions, so they stay inside whole-stage codegen.
"""

from tablelens.functions.binning import bin_bounds, right_closed_bin, step_edges
from tablelens.functions.missing import is_missing, is_present, nan_to_null, present_count
from tablelens.functions.tokens import split_literal

__all__ = [
    "bin_bounds",
    "is_missing",
    "is_present",
    "nan_to_null",
    "present_count",
    "right_closed_bin",
    "split_literal",
    "step_edges",
]
