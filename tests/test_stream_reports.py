from __future__ import annotations

from pyspark.sql import functions as F

from runscope.plans.report import STANDARD_SPEC
from runscope.streaming.reports import runs_of_keys


def test_runs_of_one_function_are_looked_up_by_many_tasks(spark):
    name = F.when(F.col("id") % 10 == 0, "other").when(F.col("id") % 10 == 1, None).otherwise("busy")
    stored = spark.range(20_000).select(F.concat(F.lit("r"), "id").alias("record_id"), name.alias("function_name"))
    keys = spark.createDataFrame([("key busy",), ("none",)], "_key string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = runs_of_keys(stored, keys, STANDARD_SPEC)
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert found.where("function_name = 'other'").isEmpty()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 18_000
    assert max(tasks) < 4_000
