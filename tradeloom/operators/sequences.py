"""Ascending, descending and cycling sequences, with values computed directly from row numbers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from tradeloom.errors import SequenceExhaustedError
from tradeloom.functions.columns import ColumnOrName, as_column

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class NumberSequence:
    """A SQL-style sequence of data type ``kind``. With ``cycle`` set, it wraps around to the opposite bound."""

    start: int = 1
    step: int = 1
    minimum: int = _LOWEST
    maximum: int = _HIGHEST
    cycle: bool = False
    kind: str = "bigint"

    def __post_init__(self) -> None:
        if self.step == 0 or not self.minimum <= self.start <= self.maximum:
            raise ValueError(
                "a sequence needs a non-zero step and a start within its bounds"
            )

    def draw(
        self, position: ColumnOrName, count: int, *, after: int | None = None
    ) -> tuple[Column, int | None]:
        """Allocate values for row numbers 1 to ``count``, returning the value column and the last allocated value.

        ``after`` is the last value of a previous allocation. If omitted, the sequence begins at ``start``.
        """
        first = self.start if after is None else after + self.step
        restart, bound = (
            (self.minimum, self.maximum)
            if self.step > 0
            else (self.maximum, self.minimum)
        )
        remaining = max((bound - first) // self.step + 1, 0)
        index = as_column(position) - 1
        if count <= remaining:
            return (index * self.step + first).cast(self.kind), (
                first + (count - 1) * self.step if count else after
            )
        if not self.cycle:
            raise SequenceExhaustedError(
                f"{count} values are needed, but {self} has {remaining} left"
            )
        period = (bound - restart) // self.step + 1
        wrapped = (index - remaining) % min(period, _HIGHEST) * self.step + restart
        values = (
            when(index < remaining, index * self.step + first).otherwise(wrapped)
            if remaining
            else wrapped
        )
        return (
            values.cast(self.kind),
            (count - 1 - remaining) % period * self.step + restart,
        )
