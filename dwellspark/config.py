"""Fixed vocabulary of the dwell-time job: signals, tag naming rules and rule categories.

Everything here is plain configuration. Operators take these values as defaults so that a
deployment with other tag names or categories can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass

# Signal names, in the order used for frame columns.
SIGNALS: tuple[str, ...] = (
    "amp_sum", "current", "valve", "temp1", "temp2", "cw_cv", "level_l", "level_ll", "dp_level",
)

# Signals kept as text in the frame; every other signal is a double.
TEXT_SIGNALS: frozenset[str] = frozenset({"valve", "level_l", "level_ll"})

# Signals every rule evaluation needs on a run-day (the required-signal gate).
REQUIRED_SIGNALS: tuple[str, ...] = ("amp_sum", "valve", "current")

# Tag names as typed in the catalog (spaces removed) and the signal each one feeds.
NAME_TO_SIGNAL: dict[str, str] = {
    "AmpSumm": "amp_sum",
    "전류": "current",
    "ProcValve": "valve",
    "액온도1": "temp1",
    "액온도2": "temp2",
    "CW_CV": "cw_cv",
    "높이L": "level_l",
    "높이LL": "level_ll",
    "차압식": "dp_level",
}

# Catalog naming rules: names with this prefix are anode tags and are not read.
EXCLUDED_PREFIX = "양극"
# Placeholder names that are excluded, the placeholder renamed to the valve tag, the text removed
# from every name, and the duplicated voltage tag that is dropped after renaming.
EXCLUDED_NAMES: tuple[str, ...] = ("col1", "col2")
RENAMED_NAMES: dict[str, str] = {"col3": "ProcValve"}
REMOVED_TEXT = "Cell"
DROPPED_NAME = "전압''전압"

# Raw readings that mean "no valid value" and reset a signal to missing until its next sample.
BAD_READINGS: tuple[str, ...] = ("System.__error", "")
# Prefix of every error reading (some carry a long message after it).
ERROR_PREFIX = "System.__error"
# Valve states are recoded to the ON/OFF vocabulary used by the rules.
VALVE_CODES: dict[str, str] = {"OPEN": "ON", "CLOSE": "OFF"}

# Hunting hits further apart than this many seconds start a new hunting section.
HUNTING_GAP_SECONDS = 100

# Plant routing: equipment of this plant id reads plant folder 4; every other plant reads 3.
PLANT4_ID = "P04"


@dataclass(frozen=True)
class Category:
    """How one rule category is evaluated.

    phase: 'D' (during operation), 'B' (before operation) or 'E' (end of operation).
    valve: whether the rule also needs valve == pv.
    test: 'cold', 'hot', 'cw', 'low' or 'hunting'.
    needs: signals that must be present that day for the rule to fire at all.
    params: parameters the rule document must provide.
    """

    name: str
    phase: str
    valve: bool
    test: str
    needs: tuple[str, ...]
    params: tuple[str, ...]


_TEMPS = ("temp1", "temp2")
_LEVELS = ("level_l", "level_ll")

CATEGORIES: dict[str, Category] = {
    c.name: c
    for c in (
        Category("D_TD", "D", True, "cold", _TEMPS, ("pv", "amp1", "amp2", "tz1", "tz2")),
        Category("D_TI", "D", True, "hot", _TEMPS, ("pv", "amp1", "amp2", "tz1", "tz2")),
        Category("B_CWO", "B", True, "cw", ("cw_cv",), ("ampsum", "amp", "pv", "cw")),
        Category("B_LLU", "B", True, "low", _LEVELS, ("ampsum", "amp", "pv", "lv1", "lv2")),
        Category("B_TD", "B", True, "cold", _TEMPS, ("ampsum", "amp", "pv", "tz1", "tz2")),
        Category("B_TI", "B", True, "hot", _TEMPS, ("ampsum", "amp", "pv", "tz1", "tz2")),
        Category("B_PLH", "B", False, "hunting", ("dp_level",), ("ampsum", "amp", "dpl1", "dpl2")),
        Category("E_TD", "E", True, "cold", _TEMPS, ("ampsum", "amp", "pv", "tz1", "tz2")),
        Category("E_TI", "E", True, "hot", _TEMPS, ("ampsum", "amp", "pv", "tz1", "tz2")),
        Category("E_LLU", "E", False, "low", _LEVELS, ("ampsum", "amp", "lv1", "lv2")),
        Category("E_PLH", "E", False, "hunting", ("dp_level",), ("ampsum", "amp", "dpl1", "dpl2")),
    )
}

DEFAULT_SET_ID = "RS-MAIN"
