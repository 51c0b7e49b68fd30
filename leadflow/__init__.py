"""leadflow: Spark jobs for a gym CRM's funnel, campaign, opt-out and intake data work.

``leadflow.plans`` holds the jobs (each takes a session and a table folder),
``leadflow.operators`` the DataFrame-to-DataFrame operators they are built
from, ``leadflow.sources`` the table schemas, scans and sinks,
``leadflow.functions`` shared column expressions and ordering helpers, and
``leadflow.streaming`` the Structured Streaming versions of the intake jobs.
"""

__version__ = "0.1.0"
