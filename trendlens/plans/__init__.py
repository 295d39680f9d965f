"""End-to-end jobs over a dataset folder, one function per job.

Each job takes a SparkSession and the folder holding the trending tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame. Jobs that
also write files take an output folder, or use a fresh folder under the session's
checkpoint folder. Each module keeps, as constants beside the jobs, SQL that states
the same results over the same tables for checking them with another engine.
"""
