"""First-matching-rule lookup against a rule table of regular expressions.

A rule table is a short curated lookup. Its enabled rows are read once and become one
conditional expression, tried in the order of the rules, so rows are matched where they
are: no row is shuffled, joined or repeated, and each pattern is compiled once a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RuleList:
    """The rules of a table in the order in which they are tried; a rule is known by its place there."""

    rules: list[Row]

    @classmethod
    def read(cls, rules: DataFrame, order: Sequence[str]) -> RuleList:
        """Enabled rules by `order`, remaining columns as tie-breaks."""
        rest = [c for c in rules.columns if c not in order]
        return cls(rules.where("enabled").orderBy(*order, *rest).collect())

    def first(self, condition: Callable[[Row], Column]) -> Column:
        """The place of the first rule whose condition holds for a row, else null."""
        place = F.lit(None).cast("int")
        for i, rule in enumerate(self.rules):
            place = F.when(condition(rule), F.lit(i)) if i == 0 else place.when(condition(rule), F.lit(i))
        return place

    def value(self, place: Column | str, name: str) -> Column:
        """A text column of the rule at a place; null where there is none."""
        return F.get(F.array(*[F.lit(rule[name]).cast("string") for rule in self.rules]).cast("array<string>"), F.col(place) if isinstance(place, str) else place)


def regex_found(text: Column, pattern: str | None) -> Column:
    """True when `pattern` is found anywhere in `text`; a null pattern always holds."""
    return F.lit(True) if pattern is None else F.coalesce(text, F.lit("")).rlike(pattern)
