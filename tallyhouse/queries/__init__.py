"""Entry points for all jobs and reports: functions of ``(spark, data_dir)`` over the landed tables.

Queries that run a job also write all of its output to the ``output`` folder, overwriting or
resuming any previous run. The landed tables are never modified.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.cluster import folder_name, new_scratch_path

# Default run time for queries, fixed so that their results are reproducible.
RUN_TIME = datetime(2026, 1, 1, 6)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, defaulting to a new one in the shared scratch space."""
    return new_scratch_path(spark, "output") if output is None else folder_name(output)
