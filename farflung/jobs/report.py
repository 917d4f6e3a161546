"""Job result type and step timer."""

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Report:
    """A job's result: a ``table`` for downstream processing and a human-readable summary from ``lines()``."""

    table: DataFrame
    lines: Callable[[], Iterable[str]]


class Stopwatch:
    """Measures the elapsed time of consecutive steps."""

    def __init__(self) -> None:
        self._last = time.perf_counter()

    def lap(self) -> int:
        """Return the milliseconds elapsed since the previous lap, or since creation for the first lap."""
        previous, self._last = self._last, time.perf_counter()
        return int((self._last - previous) * 1000)
