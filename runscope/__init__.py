"""runscope: Spark jobs over the telemetry of cloud function calls.

Run records, client output, probe captures, time marks, sales CSV lines and
archived reports go in; reports on latency, concurrency, pipelines, cold
starts, tenancy, infrastructure reuse, CPU time, cost and runtime models come
out, as DataFrames.
"""
