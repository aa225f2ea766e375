"""txscreen: screening of peer-to-peer payments on Spark.

Payments arrive as topic records or as lines of daily export files. The
library parses and validates them, counts each party's activity per time
window as sender and as receiver, blacklists parties whose daily volume or
growth passes their limits, and approves or denies every payment with a
reason, in batch over history or live with Structured Streaming.

Every operator is a function from DataFrames to a DataFrame built from
Spark SQL built-ins, so Catalyst plans the joins, shuffles and scans.
"""

__version__ = "0.1.0"
