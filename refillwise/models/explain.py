"""Plain-text explanations of scores: a fixed seven-line template.

The text restates the five scores and the profile; it is a template, not a
feature attribution. Scores print in shortest round-trip form with at least
one decimal (0.5, 0.57, 1.0), integers as digits, texts as given, and any
missing value as ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refillwise.functions import shortest_number_text

MISSING_TEXT = "unknown"


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(MISSING_TEXT))


def _score(c: Column | str) -> Column:
    return F.coalesce(shortest_number_text(c), F.lit(MISSING_TEXT))


def explanation(
    adherence: str = "adherence_score",
    refill: str = "refill_reminder_score",
    price: str = "price_sensitivity_score",
    awareness: str = "awareness_score",
    coverage: str = "coverage_confusion_score",
    age: str = "age",
    gender: str = "gender",
    state: str = "state",
    grade: str = "annual_income_grade",
    condition: str = "patient_condition",
    occupation: str = "occupation",
    marital: str = "maritial_status",
    dependants: str = "no_of_dependant",
) -> Column:
    """The seven-line explanation of one row's scores and profile."""
    lines = [
        F.concat(F.lit("Adherence score: "), _score(adherence)),
        F.concat(F.lit("Refill reminder score: "), _score(refill)),
        F.concat(F.lit("Price sensitivity score: "), _score(price)),
        F.concat(F.lit("Awareness score: "), _score(awareness)),
        F.concat(F.lit("Coverage confusion score: "), _score(coverage)),
        F.concat(
            F.lit("Profile: "), _text(age), F.lit("-year-old "), _text(gender), F.lit(" from "), _text(state),
            F.lit(", income grade "), _text(grade), F.lit(","),
        ),
        F.concat(
            _text(condition), F.lit(" condition, working as "), _text(occupation), F.lit(", "), _text(marital),
            F.lit(", with "), _text(dependants), F.lit(" dependents."),
        ),
    ]
    return F.concat_ws("\n", *lines)
