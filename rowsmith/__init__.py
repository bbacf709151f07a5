"""rowsmith: turn messy, semi-structured records into clean, typed tables with Spark.

Operators take a DataFrame and return one, so they chain with ``DataFrame.transform``.
Row-level failures are data, not exceptions: every fallible function returns a
``Checked`` pair of a value column and an error-message column, and each operator
applies an explicit policy (fail, skip, null or keep) to those errors.
"""

from rowsmith.errors import Checked, JobResult, Policy

__version__ = "0.1.0"
__all__ = ["Checked", "JobResult", "Policy", "__version__"]
