"""One validator for any table: rules, caller-given checks and messages are parameters.

A rule names a column, itself, and the condition a non-NULL value must meet. The rules of a
table become one array of violations per row, so validation is a projection: no shuffle and
no Python, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``holds`` says whether a value passes. NULL values pass unless ``on_null`` is False."""

    field: str
    name: str
    holds: Callable[[Column], Column]
    on_null: bool = True

    def broken(self) -> Column:
        value = F.col(self.field)
        return F.when(value.isNull(), F.lit(not self.on_null)).otherwise(~F.coalesce(self.holds(value), F.lit(False)))


def required(field: str) -> Rule:
    """The value is not NULL."""
    return Rule(field, "required", lambda value: value.isNotNull(), on_null=False)


def minimum(field: str, bound: float, exclusive: bool = False) -> Rule:
    """A number at or above ``bound``, or only above it; NaN fails."""
    return Rule(field, "minimum", lambda value: ~F.isnan(value) & (value > bound if exclusive else value >= bound))


def min_length(field: str, length: int) -> Rule:
    """A text of at least ``length`` code points."""
    return Rule(field, "min_length", lambda value: F.length(value) >= length)


def pattern(field: str, expression: str) -> Rule:
    """The whole text matches a regular expression."""
    return Rule(field, "pattern", lambda value: value.rlike(f"\\A(?:{expression})\\z"))


def check(field: str, name: str, holds: Callable[[Column], Column]) -> Rule:
    """A check of the caller's own, reported under ``name``."""
    return Rule(field, name, holds)


def validate(df: DataFrame, rules: Sequence[Rule], messages: Mapping[str | tuple[str, str], str] | None = None,
             errors: str = "errors") -> DataFrame:
    """Add the list of each row's violations, in the order of ``rules``.

    Each is a struct of ``path`` (the column), ``rule`` and ``message``. ``messages`` is keyed
    by (column, rule) or by column; a violation without an entry says its rule's name.
    """
    said = messages or {}

    def violation(rule: Rule) -> Column:
        text = said.get((rule.field, rule.name), said.get(rule.field, rule.name))
        return F.when(rule.broken(), F.struct(F.lit(rule.field).alias("path"), F.lit(rule.name).alias("rule"),
                                              F.lit(text).alias("message")))

    found = F.array_compact(F.array(*[violation(r) for r in rules])) if rules else F.array()
    return df.withColumn(errors, found.cast("array<struct<path:string,rule:string,message:string>>"))
