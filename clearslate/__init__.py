"""clearslate: criminal court record relief analytics on Apache Spark.

From tables of cases and charges the package links each person's history,
classifies dispositions and statutes, works out arrest-free and
conviction-free waiting periods, and decides which charges, cases and whole
records qualify to be expunged or sealed on a given date.  It also reports what
blocks the rest, and caseload and data-quality trends of the court snapshots.

Everything is a lazy DataFrame plan; nothing passes through the driver.
"""

from clearslate.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
