"""Streaming jobs that process the observations table and return the resulting table.

When rerun with the same `output_dir`, a job resumes after its last committed batch and processes
newly added files. Results do not depend on batch boundaries or arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yearweave.operators.groups import direct_members
from yearweave.sources.tables import read_table, read_tables
from yearweave.streaming import (
    alerts,
    current_values,
    deliveries,
    intake,
    repeated_cells,
)
from yearweave.streaming.feed import replay_observations
from yearweave.workspace import materialize, get_work_folder


def stream_latest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each provider's latest value per cell as corrections and editions arrive."""
    update_fn = partial(
        current_values.update_latest_values, read_table(spark, data_dir, "aliases")
    )
    work_dir = get_work_folder(spark, output_dir, "latest_values")
    return current_values.LATEST_VALUES.read(
        replay_observations(spark, data_dir, work_dir, update_fn)
    )


def stream_group_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each group's yearly CO2 total as its members' values are updated."""
    aliases, *reference_tables = read_tables(
        spark, data_dir, "aliases", "country_groups", "memberships", "entities"
    )
    members = materialize(direct_members(*reference_tables))
    update_fn = partial(current_values.update_group_totals, aliases, members)
    work_dir = get_work_folder(spark, output_dir, "group_totals")
    return replay_observations(spark, data_dir, work_dir, update_fn).read(
        current_values.GROUP_TOTALS
    )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each provider's rows, distinct IDs and missing values per UTC day."""
    work_dir = get_work_folder(spark, output_dir, "daily_intake")
    return replay_observations(
        spark, data_dir, work_dir, intake.update_daily_intake
    ).read(intake.DAILY_INTAKE)


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize rows into deliveries per provider and entity, with a 30-minute inactivity gap."""
    work_dir = get_work_folder(spark, output_dir, "delivery_sessions")
    return deliveries.DELIVERIES.read(
        replay_observations(spark, data_dir, work_dir, deliveries.update_deliveries)
    )


def stream_repeated_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track duplicate cells within an edition and whether their values conflict."""
    update_fn = partial(
        repeated_cells.update_repeated_cells, read_table(spark, data_dir, "aliases")
    )
    work_dir = get_work_folder(spark, output_dir, "repeated_cells")
    return repeated_cells.REPEATED_CELLS.read(
        replay_observations(spark, data_dir, work_dir, update_fn)
    )


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record one alert per incoming value that differs from the published value by over 25%."""
    update_fn = partial(
        alerts.update_alerts, *read_tables(spark, data_dir, "aliases", "panel")
    )
    work_dir = get_work_folder(spark, output_dir, "revision_alerts")
    return alerts.ALERTS.read(
        replay_observations(spark, data_dir, work_dir, update_fn)
    ).drop("sent_day")
