"""Collect shuffle metrics for a block of code from a temporary Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the shuffle ``rows`` and ``bytes`` written.

    ``most_scanned`` and ``most_fetched`` are the maximum input and shuffle rows read by any task.
    """
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    event_log_conf = spark_context.getConf()
    for setting in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        event_log_conf.set(setting, "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            event_log_conf,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.addSparkListener(listener)
        try:
            yield totals
        finally:
            spark_context.listenerBus().waitUntilEmpty(60_000)
            spark_context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "log").open() as log_file:
            for line in log_file:
                if line.startswith('{"Event":"SparkListenerTaskEnd"'):
                    task_metrics = json.loads(line).get("Task Metrics", {})
                    shuffle_write_metrics = task_metrics.get(
                        "Shuffle Write Metrics", {}
                    )
                    totals["rows"] += shuffle_write_metrics.get(
                        "Shuffle Records Written", 0
                    )
                    totals["bytes"] += shuffle_write_metrics.get(
                        "Shuffle Bytes Written", 0
                    )
                    input_records = task_metrics.get("Input Metrics", {}).get(
                        "Records Read", 0
                    )
                    shuffle_read_records = task_metrics.get(
                        "Shuffle Read Metrics", {}
                    ).get("Total Records Read", 0)
                    totals["most_scanned"] = max(totals["most_scanned"], input_records)
                    totals["most_fetched"] = max(
                        totals["most_fetched"], shuffle_read_records
                    )
