"""The wholesaler's named reports and batch jobs, grouped by domain.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Thresholds, dates and names
are keyword arguments. Jobs that write tables also take ``output_dir``; pass the same directory again to resume
from the stored state. A ``.sql`` file next to a job is its reference query in plain DuckDB SQL, which the tests
compare the job's output against.
"""
