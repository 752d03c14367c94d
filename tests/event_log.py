"""Helpers that use Spark's event log to inspect what an action read and sorted."""

import json
import re
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4


def capture_spark_events(
    spark, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return the Spark events it triggers. The log is written to `log_dir`."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    action()
    sc.listenerBus().waitUntilEmpty()
    sc.removeSparkListener(listener)
    listener.stop()
    return list(map(json.loads, (log_dir / log_name).read_text().splitlines()))


def get_rows_read_by_stage(
    spark, log_dir: Path, action: Callable[[], object]
) -> list[list[int]]:
    """Return per-task input row counts for each stage that read files, logging to `log_dir`."""
    counts_by_stage = defaultdict(list)
    for event in capture_spark_events(spark, log_dir, action):
        if "Task Metrics" in event:
            if rows_read := event["Task Metrics"]["Input Metrics"]["Records Read"]:
                counts_by_stage[event["Stage ID"]].append(rows_read)
    return list(counts_by_stage.values())


def count_rows_read(spark, log_dir: Path, action: Callable[[], object]) -> int:
    return sum(map(sum, get_rows_read_by_stage(spark, log_dir, action)))


def get_sort_columns(spark, log_dir: Path, action: Callable[[], object]) -> set[str]:
    """Return the input column names of all Sort nodes in the action's physical plans."""
    plans = "".join(
        e.get("physicalPlanDescription", "")
        for e in capture_spark_events(spark, log_dir, action)
    )
    return set(
        re.findall(r"(\w+)#", "".join(re.findall(r"\) Sort\b.*\nInput (.*)", plans)))
    )
