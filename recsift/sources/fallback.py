"""Reading from the first usable of several candidate sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_usable(candidates: Sequence[tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    """Return the rows of the first candidate that exists, reads and is not
    empty, tagged with its name in a ``source`` column.

    Each candidate is ``(name, loader)``; a loader that raises (missing or
    unreadable source) or yields no rows is skipped. Only one row per
    candidate is read to decide (``isEmpty``).
    """
    problems = []
    for name, loader in candidates:
        try:
            df = loader()
            if df.isEmpty():
                problems.append(f"{name}: empty")
                continue
        except (PySparkException, Py4JJavaError, OSError) as err:
            problems.append(f"{name}: {type(err).__name__}")
            continue
        return df.select(F.lit(name).alias("source"), *df.columns)
    raise FileNotFoundError("no usable source: " + "; ".join(problems))
