"""txnwatch: spotting small-then-large payment sequences in account transactions with Spark.

The core question, per account: was a small payment immediately followed by a large one
within a time limit (optionally at the same zip code)?  Batch jobs answer it with window
functions over a per-account ordering; streaming jobs answer it with per-account state in
Structured Streaming.  Everything takes and returns DataFrames.
"""

from txnwatch.rules import BASIC, DETAILED, Rule

__all__ = ["BASIC", "DETAILED", "Rule"]
