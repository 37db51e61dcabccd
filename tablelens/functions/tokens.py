"""Splitting delimited strings on a literal separator."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_literal(col: Column | str, sep: str) -> Column:
    """Split at every literal ``sep`` keeping empty pieces (``'A||B'`` gives A, '', B).

    Spark's ``split`` takes a regular expression, so the separator is escaped; an
    unescaped bar would split between every character.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)
