"""Fixed constants of the scoring model.

These values define the published scores; changing any of them changes every
stored score, so they live in one place and are passed as defaults.
"""

from __future__ import annotations

import datetime as _dt

# Default evaluation time for ages of events ("now" of a scoring run).
DEFAULT_AS_OF = _dt.datetime(2025, 6, 1, 0, 0, 0)

# Age, in days, given to an event whose time is missing or unreadable.
MISSING_EVENT_AGE_DAYS = 90

# Small constant added to every scaling range; it also moves values off exact
# rounding ties.
SCALE_EPSILON = 1e-9

# States counted as rural or under-served in the demographic score
# (exact, case-sensitive two-letter codes).
RURAL_STATES = ("MS", "WV", "AR", "AL", "KY", "NM", "MT", "WY", "AK")

# Gender weights of the demographic score, after trimming and lower-casing;
# any other value, missing included, weighs GENDER_OTHER_WEIGHT.
GENDER_WEIGHTS = {"female": 0.1, "non-binary": 0.15}
GENDER_OTHER_WEIGHT = 0.05

# Event types and outcomes the scorers recognise (compared lower-cased, untrimmed).
COVERAGE_CHECK = "coverage_check"
REMINDER = "reminder"
REFILL_REQUEST = "refill_request"
FAILED_OUTCOMES = ("failed", "abandoned")
KNOWN_EVENT_TYPES = ("coverage_check", "reminder", "refill_request", "info_page_view")

# A refill is short when supply is below this share of the prescribed days.
SHORT_REFILL_SHARE = 0.7

# The four behaviour scores, in the order the patient matrix stores them.
BEHAVIOUR_SCORES = (
    "price_sensitivity_score",
    "awareness_score",
    "coverage_confusion_score",
    "refill_reminder_score",
)

# Older score model: occupations with the high occupation risk (lower-cased,
# exact), and the risk given to every other occupation.
V1_RISKY_OCCUPATIONS = ("unemployed", "retired", "part-time")
V1_OTHER_OCCUPATION_RISK = 0.2
