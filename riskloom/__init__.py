"""Schema-generic Spark operators for screening-risk analytics.

Intake of differently formatted site files, harmonising them into one
canonical cohort, profiling, fitted preprocessing, boosted-tree training
and evaluation, and scoring of assessment requests in batch or as a stream.
"""

__version__ = "0.1.0"
