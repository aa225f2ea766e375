"""Settings and fixed values of the screening rules."""

from __future__ import annotations

from dataclasses import dataclass

# Roles a party plays in a payment.
SENDER = "sender"
RECEIVER = "receiver"
ROLES = (SENDER, RECEIVER)

# Blacklist-lifetime policies.
#   sticky    - a blacklisted party stays blacklisted (the documented rule).
#   reset     - a blacklisted party that transacts again starts over as new.
#   overwrite - as reset, and an update that would blacklist a party is
#               replaced by a new row, so only the new-row volume test flags.
STICKY = "sticky"
RESET = "reset"
OVERWRITE = "overwrite"
POLICIES = (STICKY, RESET, OVERWRITE)

# Decision reasons, checked in this order.
REASON_BOTH = "both parties are blacklisted"
REASON_FROM = "from party is blacklisted"
REASON_TO = "to party is blacklisted"
REASON_NEITHER = "neither party is blacklisted"
REASONS = (REASON_BOTH, REASON_FROM, REASON_TO, REASON_NEITHER)

# Reason written on rows that are logged without screening.
PASSTHRU = "passthru"

# Outcome counter ids.
APPROVED = "approved"
DENIED = "denied"
UNKNOWN = "unknown"
OUTCOMES = (APPROVED, DENIED, UNKNOWN)

# Quarantine error kinds, in the order they are checked.
ERR_FIELD_COUNT = "field_count"
ERR_BAD_TIMESTAMP = "bad_timestamp"
ERR_MISSING_PARTY = "missing_party"
ERRORS = (ERR_FIELD_COUNT, ERR_BAD_TIMESTAMP, ERR_MISSING_PARTY)

# Field counts of a topic message and of an export file line.
MESSAGE_FIELDS = 7
LINE_FIELDS = 5

SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class Limits:
    """Limits given to a party's new stats row.

    max_limit: a daily count above it blacklists the party (volume rule).
    chg_limit: a count above this multiple of the previous active day's count
               blacklists the party (acceleration rule).
    Both comparisons are strict.
    """

    max_limit: int = 30
    chg_limit: float = 3.0


DEFAULT_LIMITS = Limits()


def check_policy(policy: str) -> str:
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")
    return policy
