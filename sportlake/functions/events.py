"""Plate-appearance outcome vocabularies of the pitch-tracking feed.

A plate appearance ends on the pitch whose ``events`` value is set.  These
sets say which ending events count as hits, strikeouts and walks, and which
endings are not official at-bats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ending events that are base hits.
HIT_EVENTS = ("single", "double", "triple", "home_run")
# Ending events that are strikeouts.
STRIKEOUT_EVENTS = ("strikeout", "strikeout_double_play")
# Ending events that are walks (intentional included).
WALK_EVENTS = ("walk", "intent_walk")
# Ending events that do not count as at-bats.
NON_AT_BAT_EVENTS = ("walk", "intent_walk", "hit_by_pitch", "sac_fly", "sac_bunt",
                     "sac_fly_double_play", "catcher_interf", "truncated_pa")

# Plate-appearance results a clean feed is expected to hold.
EXPECTED_PA_RESULTS = ("field_out", "strikeout", "single", "walk", "double", "home_run",
                       "force_out", "grounded_into_double_play", "hit_by_pitch", "sac_fly",
                       "field_error", "triple", "double_play")


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def pa_flags(events: Column | str = "events") -> dict[str, Column]:
    """0/1 indicator columns for one pitch row; sum them to count outcomes."""
    ev = F.col(events) if isinstance(events, str) else events
    ended = ev.isNotNull()
    return {
        "pa": _flag(ended),
        "ab": _flag(ended & ~ev.isin(*NON_AT_BAT_EVENTS)),
        "hits": _flag(ev.isin(*HIT_EVENTS)),
        "home_runs": _flag(ev == "home_run"),
        "strikeouts": _flag(ev.isin(*STRIKEOUT_EVENTS)),
        "walks": _flag(ev.isin(*WALK_EVENTS)),
    }


def sql_list(values: tuple[str, ...]) -> str:
    """The values as a SQL ``IN`` list."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
