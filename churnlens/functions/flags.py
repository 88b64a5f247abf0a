"""Predicates on the text status columns.

Flags are compared exactly: only the stored text `Yes` marks a churned row
and only `No` an active one.  Variants such as `yes`, `No ` or an empty
string belong to neither, so "active" is never written as "not churned".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YES = "Yes"
NO = "No"


def is_churned(col: str = "churned") -> Column:
    return F.col(col) == F.lit(YES)


def is_active(col: str = "churned") -> Column:
    return F.col(col) == F.lit(NO)
