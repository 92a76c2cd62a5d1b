"""Host tenancy: how many runs shared a host, labelled with the host's CPU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.labels import tenancy_label
from runscope.operators.firsts import first_by_order


def tenancy(runs: DataFrame, host: str | Column = "vm_id", host_name: str = "vm_id", cpu: str = "cpu_type") -> DataFrame:
    """Per run with a host: `tenants` = runs on that host, `z_tenancy` =
    '<first cpu type> - <tenants>' ('None' for an unknown CPU).

    The host's count and first CPU are aggregated (partial aggregation keeps a
    busy host cheap) and joined back; adaptive execution splits a skewed join."""
    h = F.col(host) if isinstance(host, str) else host
    keyed = runs.withColumn(host_name, h).filter(F.col(host_name).isNotNull())
    per_host = first_by_order(keyed, [host_name], [cpu]).select(
        F.col(host_name).alias("_h"), F.col(f"first_{cpu}").alias("_cpu"), F.col("uses").alias("tenants")
    )
    joined = keyed.join(per_host, keyed[host_name] == per_host["_h"], "inner")
    return joined.withColumn("z_tenancy", tenancy_label(F.col("_cpu"), F.col("tenants"))).drop("_h", "_cpu")


def with_tenancy(runs: DataFrame, host: Column, label: str, cpu: str = "cpu_type") -> DataFrame:
    """Adds `label` = '<first cpu type> - <runs on the host>' to every run;
    null for runs without a host (a left join, so no run is lost)."""
    keyed = runs.withColumn("_host", host)
    per_host = first_by_order(keyed.filter(F.col("_host").isNotNull()), ["_host"], [cpu]).select(
        F.col("_host").alias("_h"), F.col(f"first_{cpu}").alias("_cpu"), F.col("uses").alias("_tenants")
    )
    joined = keyed.join(per_host, keyed["_host"] == per_host["_h"], "left")
    label_col = F.when(F.col("_h").isNotNull(), tenancy_label(F.col("_cpu"), F.col("_tenants")))
    return joined.withColumn(label, label_col).drop("_host", "_h", "_cpu", "_tenants")
