"""Collect Spark execution plans and task metrics from an event log scoped to one workload."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class WorkloadMetrics:
    """Executed plans, total shuffle records written, and task metrics for each plan."""

    plans: list[dict]
    shuffled_rows: int
    tasks: list[list[dict]]

    def tasks_of(self, *keywords: str) -> list[dict]:
        """Return task metrics for plans with a node whose description contains all keywords."""
        return [
            task
            for plan, tasks in zip(self.plans, self.tasks, strict=True)
            if any(
                all(kw in node["simpleString"] for kw in keywords)
                for node in _iter_plan_nodes(plan)
            )
            for task in tasks
        ]

    def memory_while_writing(self, *keywords: str) -> int:
        """Return the peak on-heap execution memory, in bytes, of any matching write task."""
        tasks = self.tasks_of("InsertInto", *keywords)
        write_tasks = (
            task for task in tasks if task["Output Metrics"]["Records Written"]
        )
        return max(task["Peak On Heap Execution Memory"] for task in write_tasks)

    def sorts_before_writing(self, *keywords: str) -> list[str]:
        """Return descriptions of Sort nodes in the final stage of writes matching all keywords."""
        write_nodes = [
            node
            for plan in self.plans
            for node in _iter_plan_nodes(plan)
            if "InsertInto" in node["nodeName"]
            and all(kw in node["simpleString"] for kw in keywords)
        ]
        assert write_nodes
        stage_nodes = (
            node
            for write in write_nodes
            for node in _iter_plan_nodes(write, until="Exchange")
        )
        return [
            node["simpleString"] for node in stage_nodes if node["nodeName"] == "Sort"
        ]

    def sorted_inputs(self) -> list[str]:
        """Return node descriptions from each Sort down to the nearest shuffle or aggregation."""
        sort_nodes = (
            node
            for plan in self.plans
            for node in _iter_plan_nodes(plan)
            if node["nodeName"] == "Sort"
        )
        input_nodes = (
            node
            for sort in sort_nodes
            for node in _iter_plan_nodes(sort, until=("Exchange", "Aggregate"))
        )
        return [node["simpleString"] for node in input_nodes]


def measure_workload(
    spark: SparkSession, workload: Callable[[], object]
) -> WorkloadMetrics:
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "workload",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false"),
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            workload()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "workload").read_bytes().splitlines()
        ]
    plans = {
        e["executionId"]: e["sparkPlanInfo"] for e in events if "sparkPlanInfo" in e
    }
    shuffle_metrics = (
        e["Task Metrics"]["Shuffle Write Metrics"]
        for e in events
        if "Task Metrics" in e
    )
    shuffled_rows = sum(m["Shuffle Records Written"] for m in shuffle_metrics)
    return WorkloadMetrics(
        list(plans.values()),
        shuffled_rows,
        [_get_task_metrics(events, execution_id) for execution_id in plans],
    )


def _get_task_metrics(events: list[dict], execution_id: int) -> list[dict]:
    jobs = (e for e in events if "Stage IDs" in e)
    execution_jobs = (
        job
        for job in jobs
        if job["Properties"].get("spark.sql.execution.id") == str(execution_id)
    )
    stage_ids = {stage_id for job in execution_jobs for stage_id in job["Stage IDs"]}
    return [
        e["Task Metrics"]
        for e in events
        if "Task Metrics" in e and e["Stage ID"] in stage_ids
    ]


def _iter_plan_nodes(plan: dict, until: str | tuple[str, ...] = ()) -> Iterator[dict]:
    yield plan
    if not plan["nodeName"].endswith(until):
        for child in plan["children"]:
            yield from _iter_plan_nodes(child, until)
