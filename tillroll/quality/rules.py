"""Column-level validation rules and named rule suites.

Bounds are inclusive, and null values violate only ``NotNull``.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType, NumericType, StringType, StructType


@dataclass(frozen=True)
class Rule(ABC):
    column: str

    kind: ClassVar[str]
    applies_to: ClassVar[type[DataType]] = DataType

    def fits(self, schema: StructType) -> bool:
        """Return whether the schema contains the column (case-sensitive) with a type that the rule supports."""
        return self.column in schema.names and isinstance(
            schema[self.column].dataType, self.applies_to
        )

    @abstractmethod
    def describe(self) -> str:
        """Return a human-readable description of the expected values."""


@dataclass(frozen=True)
class Unique(Rule):
    """Requires unique values. Every occurrence of a duplicate is a violation, including the first."""

    kind = "unique"

    def describe(self) -> str:
        return "are unique"


@dataclass(frozen=True)
class RowRule(Rule):
    """A rule that is evaluated independently for each row."""

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the rule."""
        return coalesce(self._unexpected(col(self.column)), lit(False))

    @abstractmethod
    def _unexpected(self, value: Column) -> Column: ...


@dataclass(frozen=True)
class NotNull(RowRule):
    kind = "not_null"

    def describe(self) -> str:
        return "are not null"

    def _unexpected(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class Between(RowRule):
    """Requires values within an inclusive range. A bound of None leaves that side unbounded."""

    min_value: float | None = None
    max_value: float | None = None

    kind = "between"
    applies_to = NumericType

    def describe(self) -> str:
        bounds = (("at least", self.min_value), ("at most", self.max_value))
        return "are " + (
            " and ".join(
                f"{label} {bound:g}" for label, bound in bounds if bound is not None
            )
            or "numbers"
        )

    def _unexpected(self, value: Column) -> Column:
        return (value < _bound_literal(self.min_value)) | (
            value > _bound_literal(self.max_value)
        )


@dataclass(frozen=True)
class MatchesRegex(RowRule):
    """Requires the Java regex to match anywhere in the value."""

    regex: str

    kind = "match_regex"
    applies_to = StringType

    def describe(self) -> str:
        return f"match {self.regex}"

    def _unexpected(self, value: Column) -> Column:
        return ~value.rlike(self.regex)


@dataclass(frozen=True)
class InSet(RowRule):
    values: tuple[str, ...]

    kind = "in_set"
    applies_to = StringType

    def describe(self) -> str:
        return f"are one of {', '.join(self.values)}"

    def _unexpected(self, value: Column) -> Column:
        return value.isNotNull() & ~value.isin(list(self.values))


@dataclass(frozen=True)
class Suite:
    name: str
    rules: tuple[Rule, ...]


def _bound_literal(bound: float | None) -> Column:
    """Convert a bound to a literal, using an integer where possible so IDs above 2 ** 53 aren't compared as doubles."""
    if bound is None or math.isnan(bound):
        return lit(None)
    return lit(int(bound) if abs(bound) < 2**63 and bound == int(bound) else bound)
