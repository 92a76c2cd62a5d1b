"""Decoding the text a calling client printed into run records.

Each command-line client wraps the function's JSON record its own way; the
wrapper is stripped by a rule per client, and the rest must parse as a JSON
object (single-quoted strings allowed). Records without `version` come from
failed calls (timeouts, platform errors) and are kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.json_maps import json_object_map
from runscope.functions.labels import ALL_RUNS_LABEL
from runscope.functions.numeric import round_binary

# Length of google's envelope once line breaks are removed:
# "executionId: " + 12-character id + "result: '".
GOOGLE_PREFIX_LEN = 34


def extract_record_text(cli: Column, body: Column) -> Column:
    """The record text inside a client's output."""
    first_line = F.substring_index(body, "\n", 1)
    flat = F.regexp_replace(body, "[\r\n]", "")
    return (
        F.when(cli == "aws2", F.concat(F.substring_index(body, "}{", 1), F.lit("}")))
        .when(cli == "aws1", F.substring(first_line, F.lit(1), F.length(first_line) - 1))
        .when(cli == "google", F.substring(flat, F.lit(GOOGLE_PREFIX_LEN + 1), F.length(flat) - GOOGLE_PREFIX_LEN - 1))
        .otherwise(body)
    )


def decode(responses: DataFrame) -> DataFrame:
    """Adds `record` (map of the record's fields as text, null when the text
    is not a JSON object) and `reject_reason`."""
    text = extract_record_text(F.col("cli"), F.col("body"))
    # Records written as Python literals may end in a trailing comma, which a
    # literal allows and JSON does not.
    text = F.regexp_replace(text, r"([^{,\s])\s*,\s*\}\s*$", "$1}")
    out = responses.withColumn("record", json_object_map(text, literals=True))
    reason = F.when(F.col("record").isNull(), "undecodable").when(
        ~F.map_contains_key("record", "version") | F.col("record").getItem("version").isNull(), "no_version"
    )
    return out.withColumn("reject_reason", reason)


def runs_from_responses(decoded: DataFrame) -> DataFrame:
    """Valid decoded calls with call labels, round trip and latency."""
    r = F.col("record")
    runtime = r.getItem("runtime").try_cast("double")
    rtt = (F.col("call_end_time") - F.col("call_start_time")) * 1000
    cpu_type, cpu_model = r.getItem("cpuType"), r.getItem("cpuModel")
    valid = decoded.filter(F.col("reject_reason").isNull())
    return valid.select(
        "call_id",
        r.getItem("version").alias("version"),
        r.getItem("uuid").alias("uuid"),
        r.getItem("functionName").alias("function_name"),
        r.getItem("platform").alias("platform"),
        runtime.alias("runtime"),
        rtt.alias("round_trip_time"),
        round_binary(rtt - F.floor(F.abs(runtime)) * F.signum(runtime), 2).alias("latency"),
        F.when(cpu_type.isNotNull() & cpu_model.isNotNull(), F.concat(cpu_type, F.lit(" - Model "), cpu_model))
        .otherwise(cpu_type)
        .alias("cpu_type"),
        F.lit(ALL_RUNS_LABEL).alias("z_all"),
    )


def response_rejects(decoded: DataFrame) -> DataFrame:
    """Calls that give no valid run record, with the reason."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "call_id", "cli", F.col("reject_reason").alias("reason")
    )
