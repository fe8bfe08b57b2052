"""watchpost: physical-security event analytics on Spark.

Camera and badge-reader feeds are cleaned, correlated into risk-scored
incidents by time-window rules, checked statistically, matched to policy
documents, summarised with checked citations, gated by a declarative action
policy with recorded human approvals, and sealed into hash-chained audit
tables. Every step is a DataFrame transformation that Spark plans and runs.
The feeds can also be ingested and scanned for incidents continuously, as
Structured Streaming jobs that survive restarts (``watchpost.streaming``).
"""

__version__ = "0.1.0"
