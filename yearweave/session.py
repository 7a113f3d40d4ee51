"""SparkSession setup for running jobs. The library also works with any existing session."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "yearweave", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or in local mode with `local_cores` cores."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.getOrCreate()
