"""Parsers of captured text: system files, client output, sales lines, report
documents, metric dialects and payload merges. All inputs are made up for the
tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from runscope.functions.json_maps import json_object_map
from runscope.operators import report_archive, responses, sales, telemetry
from runscope.sources.sales_files import lines_of_files

CAPTURES = ("record_id long, poll_ts long, stat string, cpuinfo string, meminfo string, vmstat string,"
            " cgroup string, env map<string,string>")

STAT_1 = "cpu  100 1 50 1000 5 0 2 3 0 0\ncpu0 60 1 30 500 5 0 1 2 0 0\nintr 9\nctxt 5000\nbtime 1700000000\n"
STAT_2 = "cpu  130 1 70 1100 5 0 2 4 0 0\ncpu0 80 1 40 540 5 0 1 3 0 0\nctxt 5600\nbtime 1700000000\n"
CPUINFO_X86 = ("processor\t: 0\nmodel\t\t: 85\nmodel name\t: Made-up CPU @ 2.50GHz\nflags\t\t: fpu vme sse\n\n"
               "processor\t: 1\nmodel\t\t: 85\nmodel name\t: Made-up CPU @ 2.50GHz\nflags\t\t: fpu vme sse\n")
CPUINFO_ARM = "processor\t: 0\nFeatures\t: fp asimd\nCPU part\t: 0xd0c\n"
MEM_1 = "MemTotal:       2048 kB\nMemFree:        1024 kB\n"
VMSTAT_1 = "pgfault 100\npgmajfault 3\npgrefill 0\n"
VMSTAT_2 = "pgfault 160\npgmajfault 4\n"


def _captures(spark):
    aws_env = {"AWS_LAMBDA_LOG_STREAM_NAME": "stream-1", "AWS_LAMBDA_FUNCTION_NAME": "fn",
               "AWS_LAMBDA_FUNCTION_MEMORY_SIZE": "512", "AWS_REGION": "region-1",
               "X_GOOGLE_FUNCTION_NAME": "other"}
    rows = [
        (1, 20, STAT_2, None, MEM_1, VMSTAT_2, None, None),
        (1, 10, STAT_1, CPUINFO_X86, MEM_1, VMSTAT_1, "0::/sandbox-root-abc123/x", aws_env),
        (1, 10, STAT_1, CPUINFO_X86, MEM_1, VMSTAT_1, "0::/sandbox-root-abc123/x", aws_env),
        (2, 10, STAT_1, CPUINFO_ARM, "MemFree: 5 kB\n", "pgfault 1\n", None, {"CONTAINER_NAME": "c1",
                                                                                 "WEBSITE_SITE_NAME": "site"}),
        (3, 10, STAT_1, None, MEM_1, VMSTAT_1, None, {"PATH": "/bin"}),
    ]
    return spark.createDataFrame(rows, CAPTURES)


def test_cpu_stat_lines(spark):
    out = {(r.record_id, r.poll_ts, r.cpu): r for r in telemetry.parse_cpu_stat(_captures(spark)).collect()}
    assert len(out) == 8
    total = out[(1, 10, "cpu")]
    assert (total.user_ms, total.system_ms, total.steal_ms, total.guest_nice_ms) == (1000, 500, 30, 0)
    assert (total.boot_time, total.context_switches) == (1700000000, 5000)
    assert out[(1, 20, "cpu0")].idle_ms == 5400


def test_cpu_and_memory_deltas(spark):
    cpu = {r.record_id: r for r in telemetry.cpu_deltas(_captures(spark)).collect()}
    assert (cpu[1].cpu_user_ms, cpu[1].cpu_kernel_ms, cpu[1].cpu_idle_ms, cpu[1].context_switches) == (300, 200, 1000,
                                                                                                       600)
    assert cpu[1].delta_error is False
    assert cpu[2].delta_error is True and cpu[2].cpu_user_ms is None
    mem = {r.record_id: r for r in telemetry.memory_deltas(_captures(spark)).collect()}
    assert (mem[1].page_faults, mem[1].major_page_faults) == (60, 1)
    per_poll = {(r.record_id, r.poll_ts): r for r in telemetry.parse_memory(_captures(spark)).collect()}
    assert per_poll[(2, 10)].total_memory_kb is None and per_poll[(2, 10)].free_memory_kb == 5
    assert per_poll[(2, 10)].major_page_faults is None


def test_cpu_info(spark):
    info = {r.record_id: r for r in telemetry.parse_cpu_info(_captures(spark)).collect()}
    assert set(info) == {1, 2}
    assert (info[1].cpu_type, info[1].cpu_model, info[1].cpu_cores, info[1].architecture) == (
        "Made-up CPU @ 2.50GHz", "85", 2, "x86")
    assert info[1].flags == ["fpu", "vme", "sse"]
    assert (info[2].cpu_type, info[2].architecture, info[2].flags) == (None, "arm64", ["fp", "asimd"])


def test_platform_detection_first_key_wins(spark):
    plat = {r.record_id: r for r in telemetry.detect_platform(_captures(spark)).collect()}
    assert (plat[1].platform, plat[1].function_name, plat[1].function_memory, plat[1].vm_id) == (
        "AWS Lambda", "fn", 512, "abc123")
    assert (plat[2].platform, plat[2].container_id, plat[2].function_name) == ("Azure Functions", "c1", "site")
    assert plat[3].platform == "Unknown Platform"


def test_enrichment_one_row_per_run(spark):
    out = {r.record_id: r for r in telemetry.probe_capture_enrichment(_captures(spark)).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].platform, out[1].cpu_cores, out[1].page_faults, out[1].total_memory_kb) == ("AWS Lambda", 2, 60,
                                                                                                 2048)


def test_phase_timings(spark):
    marks = spark.createDataFrame(
        [(1, "start", 100), (1, "probe_done", 110), (1, "probe_done", 130), (1, "user_done", 150), (1, "finish", 190),
         (1, "start", 100), (2, "start", 5), (2, "download_done", 9)],
        "record_id long, mark string, ts long",
    )
    out = {r.record_id: r for r in telemetry.phase_timings(marks).collect()}
    assert (out[1].framework_runtime, out[1].user_runtime, out[1].framework_runtime_deltas, out[1].runtime) == (
        10, 40, None, 90)
    assert (out[2].download_done, out[2].runtime) == (4, None)


def test_decode_client_output(spark):
    record = '{"version": "1", "runtime": "12.5", "functionName": "f", "cpuType": "T", "cpuModel": "9"}'
    rows = [
        (1, "aws2", record + '{\n "StatusCode": 200\n}\n', 10.0, 10.5),
        (2, "aws1", record + "{\n}\n", 10.0, None),
        (3, "google", "executionId: abcdefghijkl\nresult: '" + record + "'\n", 1.0, 2.0),
        (4, "ibm", "{'version': '1', 'runtime': 3}", 1.0, 1.25),
        (5, "http", "Rate exceeded", 1.0, 2.0),
        (6, "http", '{"errorMessage": "Task timed out"}', 1.0, 2.0),
        (7, "ibm", '{"version": "1", "runtime": 5', 1.0, 2.0),
        (8, "aws2", '{"version": "1", "runtime": 5, ', 1.0, 2.0),
        (9, "http", "{,}", 1.0, 2.0),
    ]
    df = spark.createDataFrame(rows, "call_id long, cli string, body string, call_start_time double,"
                                     " call_end_time double")
    decoded = responses.decode(df)
    runs = {r.call_id: r for r in responses.runs_from_responses(decoded).collect()}
    # A literal may end in a trailing comma (call 8, cut off before its last field).
    assert set(runs) == {1, 2, 3, 4, 8}
    assert (runs[1].runtime, runs[1].round_trip_time, runs[1].latency, runs[1].cpu_type) == (12.5, 500.0, 488.0,
                                                                                             "T - Model 9")
    assert runs[2].round_trip_time is None and runs[2].latency is None
    assert runs[4].runtime == 3.0 and runs[4].function_name is None
    rejects = {r.call_id: r.reason for r in responses.response_rejects(decoded).collect()}
    assert rejects == {5: "undecodable", 6: "no_version", 7: "undecodable", 9: "undecodable"}


def test_sales_rules(spark):
    # Made-up sales lines, including a repeated header and broken rows.
    lines = [
        ("a.csv", 0, sales.HEADER),
        ("a.csv", 1, "R,C,T,Online,C,3/1/2020,7,2/28/2020,5,1.00,0.50,8.00,4.00,1.00\r"),
        ("a.csv", 2, "R,C,T,Online,c,3/1/2020,7,2/28/2020,5,1.00,0.50,8.00,4.00,-1.00"),
        ("a.csv", 3, sales.HEADER),
        ("a.csv", 4, "R,C,T,Online,X,2/30/2024,8,2/28/2020,5,1.00,0.50,8.00,4.00,-1.00"),
        ("a.csv", 5, "R,C,T,Online,X,2/3/2024,9,2/28/2020,5,1.00,0.50,0.00,4.00,-1.00"),
        ("a.csv", 6, "R,C,T,Online,X,2/3/2024,x9,2/28/2020,5,1.00,0.50,8.00,4.00,-1.00"),
        ("a.csv", 7, "R,C,T,On,line,X,2/3/2024,9,2/28/2020,5,1.00,0.50,8.00,4.00,-1.00"),
        ("a.csv", 8, "R,C,T,Online,H,12/31/2024,10,1/2/2025,5,1.00,0.50,8.00,4.00,-1.00"),
        ("a.csv", 9, "R,C,T,Online,L,1/1/2024,11,1/2/2024,5,,0.50,8.00,4.00,-1.00"),
        ("b.csv", 0, "R,C,T,Online,M,12/31/2024,10,1/2/2025,5,1.00,0.50,8.00,4.00,-3.00"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    out, bad = sales.transform(df)
    got = {r.order_id: r for r in out.collect()}
    assert set(got) == {7, 10}
    assert (got[7].order_priority, got[7].order_processing_time, got[7].gross_margin) == ("Critical", -2,
                                                                                          Decimal("0.13"))
    assert (got[10].order_priority, got[10].gross_margin, got[10].file_name) == ("High", Decimal("-0.13"), "a.csv")
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {4: "bad_date", 5: "zero_revenue", 6: "bad_number", 7: "field_count", 9: "bad_number"}
    text = sorted(r.line for r in sales.csv_lines(out).collect())
    assert "R,C,T,Online,Critical,3/1/2020,7,2/28/2020,5,1.00,0.50,8.00,4.00,1.00,-2,0.13" in text
    assert sales.OUTPUT_HEADER in text


def test_lines_of_files_keep_numbers(spark):
    files = spark.createDataFrame([("f.csv", "h\na\r\n\nb\n"), ("g.csv", "x")], "file_name string, value string")
    got = sorted((r.file_name, r.line_no, r.line) for r in lines_of_files(files).collect())
    assert got == [("f.csv", 0, "h"), ("f.csv", 1, "a\r"), ("f.csv", 2, ""), ("f.csv", 3, "b"), ("g.csv", 0, "x")]


def test_report_archive_split(spark):
    doc = ("\nTitle line\nSetting up: a=1\n\nRaw results:\na,b,c\n1,2,3\n4,5\n6,7,8,9\n\n\ncpuType:\n"
           "cpuType,uses\nX,2\n")
    files = spark.createDataFrame([("r1", doc)], "file_name string, content string")
    got = sorted(tuple(r) for r in report_archive.split_reports(files).collect())
    assert got == [
        ("r1", "Raw results", 1, "a", "1"), ("r1", "Raw results", 1, "b", "2"), ("r1", "Raw results", 1, "c", "3"),
        ("r1", "Raw results", 2, "a", "4"), ("r1", "Raw results", 2, "b", "5"),
        ("r1", "Raw results", 3, "a", "6"), ("r1", "Raw results", 3, "b", "7"), ("r1", "Raw results", 3, "c", "8"),
        ("r1", "cpuType", 1, "cpuType", "X"), ("r1", "cpuType", 1, "uses", "2"),
    ]


def test_json_objects_are_read_strictly_and_as_written(spark):
    # Made-up payloads: exact numbers, trailing text, repeated keys, literals.
    cases = {
        '{"a": 1.50, "b": "1.50 \\"x\\": 2.50", "c": 1e5, "d": {"e": [1, 2]}, "f": -0.10}':
            {"a": "1.50", "b": '1.50 "x": 2.50', "c": "1e5", "d": '{"e":[1,2]}', "f": "-0.10"},
        '{"a": 1} x': None, '{"a": 1}}': None, '{"a": 1},{"b": 2}': None, '{"a": 1}]': None, '[1]': None, "5": None, "": None, "null": None,
        '{"a": 1, "b": 2, "a": 3}': {"a": "3", "b": "2"}, "{}": {}, ' {"a": null} ': {"a": None}, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    for row in df.select("text", json_object_map(F.col("text")).alias("m")).collect():
        assert row.m == cases[row.text], row.text
    literals = {
        "{'a': None, 'b': True, 'c': 'None, True', \"d\": False}": {"a": None, "b": "true", "c": "None, True", "d": "false"},
        "{'a': 'x'} y": None, "{'a': 2.50}": {"a": "2.50"},
    }
    df = spark.createDataFrame([(k,) for k in literals], "text string")
    for row in df.select("text", json_object_map(F.col("text"), literals=True).alias("m")).collect():
        assert row.m == literals[row.text], row.text


def test_experiments_named_by_digits_stay_text(spark, tmp_path):
    from runscope.sinks.tables import write_runs
    from runscope.sources.run_files import read_runs

    path = str(tmp_path / "runs")
    write_runs(spark.createDataFrame([(1, "007"), (2, "010")], "record_id long, experiment string"), path)
    assert {(r.record_id, r.experiment) for r in read_runs(spark, path).collect()} == {(1, "007"), (2, "010")}
