"""Columns by their literal names, also where those hold dots or other signs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields(names: Iterable[str]) -> list[Column]:
    """The columns called ``names``; a dot in a name doesn't lead into a struct."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]
