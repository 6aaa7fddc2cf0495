"""The four match rules and their scoring configuration."""

from dataclasses import dataclass
from enum import IntEnum
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(IntEnum):
    """Rules for matching two people on the same team, strongest first. Values are bit flags."""

    EMAIL = 1
    PHONE = 2
    NAME = 4
    FUZZY = 8

    @property
    def flag(self) -> str:
        """Name of the boolean column that indicates whether this rule matched."""
        return f"{self.name.lower()}_match"

    def within(self, rule_mask: Column) -> Column:
        """Return whether this rule's bit is set in a bitmask of rules."""
        return rule_mask.bitwiseAND(self.value) != 0


@dataclass(frozen=True)
class Scoring:
    """Match scores and thresholds. Scores are not additive: a pair gets its highest rule score."""

    email: int = 100
    phone: int = 90
    name: int = 80
    fuzzy: int = 60
    fuzzy_threshold: Fraction = Fraction(4, 5)
    review_up_to: int = 60

    def __post_init__(self) -> None:
        if not 100 >= self.email > self.phone > self.name > self.fuzzy > 0:
            raise ValueError("scores must lie in 1..100 and fall from email to fuzzy")
        if not isinstance(self.fuzzy_threshold, Fraction):
            raise TypeError(
                "fuzzy_threshold must be a Fraction, so that its boundary is exact"
            )

    def of(self, rule: Rule) -> int:
        """Return the score configured for a rule."""
        return getattr(self, rule.name.lower())

    def score(self, rule_mask: Column) -> Column:
        """Return the score of the strongest rule in a bitmask, or 0 if it is empty or null."""
        scores_by_priority = (
            F.when(rule.within(rule_mask), self.of(rule)) for rule in Rule
        )
        return F.coalesce(*scores_by_priority, F.lit(0))

    def needs_review(self, score: Column) -> Column:
        """Return whether a record with this score needs manual review."""
        return score <= self.review_up_to


DEFAULT_SCORING = Scoring()
