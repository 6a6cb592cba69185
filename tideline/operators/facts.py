"""All six fact tables from one set of decoded events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tideline.operators.applications import app_ids, build_applications
from tideline.operators.configs import ConfigPolicy, build_configs
from tideline.operators.executors import build_executors
from tideline.operators.jobs import build_jobs, map_stages_to_jobs
from tideline.operators.sql import build_sql_executions
from tideline.operators.stages import build_stages, task_samples

FACT_NAMES = ("applications", "jobs", "stages", "executors", "sql_executions", "configs")


@dataclass
class Facts:
    applications: DataFrame
    jobs: DataFrame
    stages: DataFrame
    executors: DataFrame
    sql_executions: DataFrame
    configs: DataFrame

    def items(self):
        return [(n, getattr(self, n)) for n in FACT_NAMES]


def build_facts(events: DataFrame, policy: ConfigPolicy = ConfigPolicy(), collect_tasks: bool = True) -> Facts:
    """Build every fact table from ``events`` (the output of ``decode_events``).

    The events should be persisted or checkpointed by the caller when several
    tables are computed, so each line is parsed once.
    """
    ids = app_ids(events)
    jobs = build_jobs(events, ids)
    executors = build_executors(events, ids)
    samples = task_samples(events, collect_tasks)
    return Facts(
        applications=build_applications(events, jobs, executors),
        jobs=jobs,
        stages=build_stages(events, ids, map_stages_to_jobs(events), samples),
        executors=executors,
        sql_executions=build_sql_executions(events, ids),
        configs=build_configs(events, ids, policy),
    )
