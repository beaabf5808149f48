"""Value domains of the ticket source and the label corrections of the dimensions.

The misspelled labels are real source values and must be matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity labels corrected for display; other labels pass through unchanged.
SEVERITY_DISPLAY_FIXES = {"Unclasified": "Unclassified", "Mayor": "Major"}
# Severity business tier by level; other levels have no tier.
SEVERITY_TIERS = {0: "Unknown", 1: "Low", 2: "Medium", 3: "High", 4: "Critical"}

# Priority labels corrected for display; other labels pass through unchanged.
PRIORITY_DISPLAY_FIXES = {"Unassiged": "Unassigned", "Mid": "Medium"}
# Priority code and business tier by level; other levels have neither.
PRIORITY_CODES = {0: "P4", 1: "P3", 2: "P2", 3: "P1"}
PRIORITY_TIERS = {0: "Unassigned", 1: "Low", 2: "Medium", 3: "High"}

# Allowed (level, label) pairs as they arrive from the source.
ALLOWED_PRIORITY_PAIRS = [(0, "Unassiged"), (1, "Low"), (2, "Mid"), (3, "High")]
ALLOWED_SEVERITY_PAIRS = [(0, "Unclasified"), (1, "Minor"), (2, "Normal"), (3, "Mayor"), (4, "Urgent")]

# Accepted values of the categorical ticket columns.
ISSUE_TYPES = ["IT Request", "IT Error"]
REQUEST_CATEGORIES = ["System", "Hardware", "Login Access", "Software"]
SATISFACTION_SCORES = [1, 2, 3, 4, 5]

# Business tiers a dimension may carry.
SEVERITY_TIER_VALUES = list(SEVERITY_TIERS.values())
PRIORITY_TIER_VALUES = list(PRIORITY_TIERS.values())
PRIORITY_CODE_VALUES = list(PRIORITY_CODES.values())
SEVERITY_DISPLAY_VALUES = ["Unclassified", "Minor", "Normal", "Major", "Urgent"]
PRIORITY_DISPLAY_VALUES = ["Unassigned", "Low", "Medium", "High"]


def lookup(key: Column, mapping: dict, otherwise: Column | None = None) -> Column:
    """``CASE key WHEN k THEN v ... [ELSE otherwise] END`` from a small dict."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(otherwise) if otherwise is not None else expr


def severity_display(label: Column) -> Column:
    return lookup(label, SEVERITY_DISPLAY_FIXES, label)


def severity_tier(level: Column) -> Column:
    return lookup(level, SEVERITY_TIERS)


def priority_display(label: Column) -> Column:
    return lookup(label, PRIORITY_DISPLAY_FIXES, label)


def priority_code(level: Column) -> Column:
    return lookup(level, PRIORITY_CODES)


def priority_tier(level: Column) -> Column:
    return lookup(level, PRIORITY_TIERS)


def pair_is_allowed(level: Column, label: Column, pairs: list[tuple[int, str]]) -> Column:
    """True when some allowed pair agrees on every non-NULL component.

    So ``(NULL, NULL)`` and ``(0, NULL)`` pass while ``(9, NULL)`` fails.
    """
    ok = F.lit(False)
    for lv, lb in pairs:
        ok = ok | ((level.isNull() | (level == F.lit(lv))) & (label.isNull() | (label == F.lit(lb))))
    return ok
