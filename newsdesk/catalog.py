"""Taxonomy and action catalog, kept as data.

Enrichment gives each article one of six topic labels or 'unknown'. Articles labeled
banking or terrorism are triaged: a model chooses actions from the catalog of their
category, and each chosen action becomes a decision row and a queue entry.
"""

from __future__ import annotations

from typing import NamedTuple

# The six topic labels, in tie-break order, and the abstention label.
LABELS = ("sports", "pharma", "technology", "banking", "startups", "terrorism")
UNKNOWN = "unknown"
TAXONOMY = LABELS + (UNKNOWN,)

BANKING = "banking"
TERRORISM = "terrorism"
CRITICAL = (BANKING, TERRORISM)

# Model tasks of the recorded replies.
TASK_SUMMARY = "summary"
TASK_LABEL = "label"
ROUTE_TASK = {BANKING: "banking_route", TERRORISM: "terrorism_route"}


class Action(NamedTuple):
    category: str
    name: str
    severity: str
    status: str
    # Verb phrase used in the error status when the article has no title.
    phrase: str
    # When the action is chosen (shown to the routing model).
    description: str

    @property
    def error_status(self) -> str:
        return f"Error: Could not {self.phrase} due to missing information."


# The seven triage actions: category, name, log level, status, phrase, purpose.
ACTIONS = (
    Action(BANKING, "trigger_fraud_alert", "WARNING", "Fraud alert triggered.", "trigger fraud alert",
           "Someone is cheating customers or the bank; the fraud desk warns those who may lose money"),
    Action(BANKING, "analyze_rate_change", "INFO", "Interest rate analysis done.", "analyze rate change",
           "A central bank moved its rates or hinted at it; treasury works out what that costs"),
    Action(BANKING, "forward_to_risk_team", "INFO", "Escalated to risk team.", "forward to risk team",
           "A lender or market the bank depends on is in trouble; risk officers look at the exposure"),
    Action(BANKING, "forward_to_monitoring_team", "INFO", "Escalated to special monitoring team.",
           "forward to special monitoring team", "A watched person or company is named; the article belongs in that file"),
    Action(TERRORISM, "trigger_emergency_alert", "WARNING", "Emergency alert triggered.", "trigger emergency alert",
           "People are in danger at this moment; the duty officer must know within minutes"),
    Action(TERRORISM, "forward_to_security_ops", "INFO", "Security team notified.", "forward to security team",
           "Somebody may be preparing or funding violence; investigators follow the lead"),
    Action(TERRORISM, "flag_for_gov_review", "INFO", "Flagged for manual government review.",
           "flag for government review",
           "Nobody can tell yet whether the report is true or what is behind it; an official reads it first"),
)

# Decision for a banking article whose model chose nothing.
NO_ACTION = "no_action"
# A terrorism article whose model chose nothing is flagged for review.
TERRORISM_DEFAULT_ACTION = "flag_for_gov_review"

MISSING_TITLE_SEVERITY = "ERROR"
ERROR_MISSING_TITLE = "missing_title"
ERROR_INVALID_ACTION = "invalid_action"
ERROR_MODEL = "model_error"


def actions_of(category: str) -> tuple[Action, ...]:
    return tuple(a for a in ACTIONS if a.category == category)


def action(name: str) -> Action:
    for a in ACTIONS:
        if a.name == name:
            return a
    raise KeyError(name)
