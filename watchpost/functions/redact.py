"""Personal-data redaction patterns, applied in order to free text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RedactionRule:
    name: str
    pattern: str
    replacement: str


# Redaction patterns in the order they are applied: e-mail address,
# ten-digit phone number, SSN-shaped number.
DEFAULT_RULES = (
    RedactionRule("email", r"[\w.+-]+@[\w-]+\.[\w.-]+", "[EMAIL-REDACTED]"),
    RedactionRule("phone", r"\b\d{10}\b", "[PHONE-REDACTED]"),
    RedactionRule("ssn", r"\b\d{3}-\d{2}-\d{4}\b", "[SSN-REDACTED]"),
)


def redact(text, rules=DEFAULT_RULES, enabled: bool = True) -> Column:
    """Apply each rule's pattern (Unicode-aware classes) to every match in turn."""
    c = F.col(text) if isinstance(text, str) else text
    if not enabled:
        return c
    for rule in rules:
        c = F.regexp_replace(c, "(?U)" + rule.pattern, rule.replacement)
    return c
