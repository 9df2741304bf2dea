"""slotwise: appointment analytics for many booking sites on Spark.

Every operator is a function from DataFrames to a DataFrame.  The jobs in
``slotwise.plans`` read the snapshot tables from a folder, call the
operators and return the result lazily, so Catalyst plans the whole job.
"""

from slotwise.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
