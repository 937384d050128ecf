"""Keys that identify texts by their content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(text: str) -> Column:
    """A 16-byte digest that equal texts share; null for a null text."""
    return F.unhex(F.md5(F.encode(text, "UTF-8")))
