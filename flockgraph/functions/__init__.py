"""Reusable column expressions.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and needs no Python at run time.
"""

from flockgraph.functions.calendar import utc_date, utc_hour, utc_month
from flockgraph.functions.numbers import floor_one_significant_digit

__all__ = [
    "floor_one_significant_digit",
    "utc_date",
    "utc_hour",
    "utc_month",
]
