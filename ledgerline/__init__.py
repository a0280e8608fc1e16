"""Business rules and sales analytics on Spark DataFrames.

Sales records arrive as delivered text lines; rules live in a catalog table and
are applied to whole tables as native Spark expressions; order state is kept in
a wide-column cell table. Every job here is a DataFrame plan that Catalyst
optimizes and Spark runs in parallel.

Start from `ledgerline.jobs.JOBS` (every job by name), `ledgerline.plans`
(the jobs as functions of a session and a data folder) and
`ledgerline.streaming.jobs` (the streaming jobs).
"""

__version__ = "0.1.0"
