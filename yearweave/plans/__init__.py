"""Jobs: functions that take a SparkSession and an input directory and apply operators to tables.

Jobs that write output also take an `output_dir`, which defaults to a new shared scratch directory.
The `.sql` file next to a job is an independent DuckDB reference implementation used by the tests.
"""
