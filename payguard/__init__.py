"""payguard: payment-risk scoring on Spark.

Batch and streaming jobs that ingest a payment stream and a demographic
changelog, compute rolling per-customer activity, enrich, validate and encode
requests, score them with stored tree ensembles, archive and alert on the
scores, and monitor the archive for data quality, drift, bias and accuracy.

Operators (``payguard.operators``) take and return DataFrames. Jobs over a
folder of tables (``payguard.plans``) read the raw tables and chain them.
"""

__version__ = "0.1.0"
