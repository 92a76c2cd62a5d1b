"""Jobs that write results: report folders, sales CSV files, compacted run
tables, stored models and baseline lists."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from runscope.plans import run_queries as rq
from runscope.plans import table_queries as tq
from runscope.plans.report import STANDARD_SPEC, ReportSpec, run_report_job


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_report_job_writes_sections_and_never_overwrites(spark, sf001):
    out = os.path.join(_tmp(), "report")
    runs = os.path.join(sf001, "run_records.parquet")
    first = run_report_job(spark, runs, STANDARD_SPEC, out)
    second = run_report_job(spark, runs, STANDARD_SPEC, out)
    assert first == out and second == out + "-1"
    sections = sorted(os.listdir(first))
    assert {"raw", "group_cpu_type", "group_function_memory", "group_platform", "group_z_all", "footer",
            "raw_function_memory"} <= set(sections)
    footer = spark.read.option("header", True).csv(f"{first}/footer").first()
    assert int(footer.successful_runs) > 0 and int(footer.removed_runs) == 0
    group = spark.read.option("header", True).csv(f"{first}/group_z_all").first()
    assert group.group_value == "Final Results:"


def test_report_spec_from_experiment_options():
    # Made-up experiment options in the camel-case form experiment files use.
    spec = ReportSpec.from_json(json.dumps({
        "outputGroups": ["cpuType", "zAll"], "showAsList": ["vmuptime"], "showAsSum": ["newcontainer"],
        "ignoreByGroup": {"cpuType": ["cpuModel"]}, "invalidators": {"lang": "bash"},
        "removeDuplicateContainers": True, "overlapFilter": "functionName", "ignoreFromAll": ["zAll"]}))
    assert spec.output_groups == ("cpu_type", "z_all")
    assert spec.show_as_list == {"vm_uptime": "vm_uptime_list"}
    assert spec.remove_duplicate_containers and spec.overlap_filter == "function_name"
    assert spec.ignore_by_group == {"cpu_type": ("cpu_model",)}
    assert spec.invalidators == {"lang": "bash"}


def test_sales_job_writes_one_csv_per_input(spark, sf001):
    src, dst = _tmp(), os.path.join(_tmp(), "out")
    lines = spark.read.parquet(os.path.join(sf001, "etl_lines.parquet"))
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    target = names[0]
    texts = lines.filter(F.col("file_name") == target).orderBy("line_no").collect()
    with open(os.path.join(src, "upload.csv"), "w", newline="") as f:
        f.write("\n".join(r.line for r in texts) + "\n")
    location, size = tq.sales_etl_job(spark, src, dst)
    assert location == dst and size > 0
    written = open(os.path.join(dst, "upload-et.csv")).read().splitlines()
    assert written[0].endswith("Order Processing Time,Gross Margin")
    one_file = spark.createDataFrame([(r.file_name, r.line_no, r.line) for r in texts],
                                     "file_name string, line_no long, line string")
    from runscope.operators import sales as sales_ops

    want, _ = sales_ops.transform(one_file)
    assert sorted(written[1:]) == sorted(r.line for r in sales_ops.csv_lines(want).collect()
                                         if r.line != written[0])


def test_compaction_of_result_files(spark, sf001):
    src, out = _tmp(), os.path.join(_tmp(), "runs")
    sample = rq.experiment_compaction(spark, sf001).limit(50)
    rows = [r.asDict(recursive=True) for r in sample.collect()]
    for i, r in enumerate(rows):
        r["landed_at"] = r["landed_at"].isoformat() if r["landed_at"] else None
        with open(os.path.join(src, f"run_{i}.json"), "w") as f:
            json.dump(r, f)
    with open(os.path.join(src, "run_copy.json"), "w") as f:
        json.dump(rows[0], f)
    with open(os.path.join(src, "broken.json"), "w") as f:
        f.write('{"record_id": 1, "experiment": ')  # made-up truncated file
    bad = rq.compact_result_files(spark, src, out)
    assert [os.path.basename(r.file) for r in bad.collect()] == ["broken.json"]
    rq.compact_result_files(spark, src, out)
    back = spark.read.parquet(out)
    assert back.count() == len(rows) == back.select("record_id").distinct().count()
    assert set(back.columns) == set(sample.columns)


def test_models_and_baseline_lists(spark, sf001):
    base = _tmp()
    containers, hosts = rq.save_baseline_lists(spark, sf001, base)
    assert spark.read.parquet(containers).count() > 0 and spark.read.parquet(hosts).count() > 0
    models = rq.save_runtime_models(spark, sf001, os.path.join(base, "models"))
    m = spark.read.parquet(models)
    assert m.count() > 0 and len(m.first().coefficients) == len(m.first().features)
    raw = rq.write_raw_by_group(spark, sf001, os.path.join(base, "raw"))
    assert any(d.startswith("function_memory=") for d in os.listdir(raw))


def test_experiment_folders_and_report_archive(spark, sf001):
    from runscope.operators.report_archive import split_reports
    from runscope.sources.report_files import read_reports
    from runscope.sources.run_files import read_experiments

    root = _tmp()
    sample = rq.experiment_compaction(spark, sf001).limit(6).collect()
    for i, r in enumerate(sample):
        d = os.path.join(root, "exp-a" if i % 2 else "exp-b")
        os.makedirs(d, exist_ok=True)
        row = r.asDict(recursive=True)
        row["landed_at"] = None
        with open(os.path.join(d, f"run_{i}.json"), "w") as f:
            json.dump(row, f)
    runs, bad = read_experiments(spark, root)
    assert sorted({r.experiment for r in runs.collect()}) == ["exp_a", "exp_b"] and bad.count() == 0

    docs = _tmp()
    with open(os.path.join(docs, "report-1.csv"), "w") as f:
        f.write("Title\n\ncpuType:\ncpuType,uses\nX,3\n")
    cells = split_reports(read_reports(spark, docs)).collect()
    assert [(c.section, c.column_name, c.value) for c in cells] == [("cpuType", "cpuType", "X"),
                                                                    ("cpuType", "uses", "3")]


def test_report_document_written_in_order(spark, sf001):
    from runscope.plans.report import report_document, write_document

    doc = report_document(spark.read.parquet(os.path.join(sf001, "run_records.parquet")), STANDARD_SPEC)
    path = write_document(doc, os.path.join(_tmp(), "doc"))
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = [line for p in parts for line in open(os.path.join(path, p)).read().splitlines()]
    assert lines[0] == "Run report"
    assert "group_z_all:" in lines and "footer:" in lines
    head = lines.index("group_function_memory:")
    end = next(i for i in range(head + 1, len(lines)) if lines[i].endswith(":") and "," not in lines[i])
    values = [int(line.split(",")[0]) for line in lines[head + 2:end] if line[0].isdigit()]
    assert len(values) > 1 and values == sorted(values)


def test_sales_lines_numbered_across_splits(spark):
    from runscope.sources.sales_files import read_sales_lines

    src = _tmp()
    # Made-up upload: a header, lines of varying length, an empty line, CRLF endings.
    body = ["Region,Country"] + [f"r{i}," + "x" * (i % 37) + ("\r" if i % 5 == 0 else "") for i in range(3000)]
    body.insert(100, "")
    with open(os.path.join(src, "big.csv"), "w", newline="") as f:
        f.write("\n".join(body) + "\n")
    with open(os.path.join(src, "small.csv"), "w", newline="") as f:
        f.write("a\nb")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in read_sales_lines(spark, src).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted([("big.csv", i, line) for i, line in enumerate(body)] + [("small.csv", 0, "a"), ("small.csv", 1, "b")])
    assert got == want


def test_report_with_tenancy_groups(spark, sf001):
    from runscope.plans.report import ReportSpec, group_report, report_tables

    spec = ReportSpec(output_groups=("z_tenancy", "z_tenancy_per_iteration", "z_all"), overlap_filter="function_name")
    records = spark.read.parquet(os.path.join(sf001, "run_records.parquet"))
    tables = report_tables(records, spec)
    assert "group_z_tenancy" not in tables and "group_z_tenancy_per_iteration" in tables
    per_it = {r.group_value: r.uses for r in tables["group_z_tenancy_per_iteration"].collect()}
    labelled = {k: v for k, v in per_it.items() if k is not None}
    # Every label ends with the host's run count in that iteration, and the groups
    # hold exactly those runs when the label is unique to the host.
    assert labelled and all(k.rsplit(" - ", 1)[1].isdigit() for k in labelled)
    totals = {r.group_column: r.uses for r in group_report(records, spec).filter(F.col("group_column") == "z_all").collect()}
    assert totals["z_all"] == sum(per_it.values())


def test_document_raw_sections_in_arrival_order(spark, sf001):
    from runscope.plans.report import report_document, write_document

    records = spark.read.parquet(os.path.join(sf001, "run_records.parquet"))
    path = write_document(report_document(records, STANDARD_SPEC), os.path.join(_tmp(), "doc"))
    lines = [line for p in sorted(q for q in os.listdir(path) if q.startswith("part-"))
             for line in open(os.path.join(path, p)).read().splitlines()]
    head = lines.index("raw_function_memory:")
    cols = lines[head + 1].split(",")
    rows = []
    for line in lines[head + 2:]:
        if line == "footer:":
            break
        rows.append(dict(zip(cols, line.split(","))))
    keys = [(int(r["function_memory"]) if r["function_memory"] != "NONE" else -1,
             r["end_time"] == "NONE", int(r["end_time"]) if r["end_time"] != "NONE" else 0, r["file_path"],
             int(r["record_id"])) for r in rows]
    assert len(keys) > 10 and keys == sorted(keys)


def test_command_line_lists_and_runs_reports(spark, sf001, capsys):
    from runscope.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert any(line.startswith("run_report: ") for line in listed) and len(listed) > 60
    out = os.path.join(_tmp(), "cpu")
    assert main(["run", "cpu_type_report", sf001, out, "--format", "json"]) == 0
    assert spark.read.json(out).count() > 0


def test_enrichment_and_response_jobs_write_tables(spark, sf001):
    out = os.path.join(_tmp(), "enriched")
    tq.enrich_captures_job(spark, sf001, out)
    assert spark.read.parquet(out).count() == tq.probe_capture_enrichment(spark, sf001).count()
    responses = spark.read.parquet(os.path.join(sf001, "call_responses.parquet"))
    runs_path, rejects_path = tq.ingest_responses_job(spark, responses, os.path.join(_tmp(), "calls"))
    got = spark.read.parquet(runs_path).count() + spark.read.parquet(rejects_path).count()
    assert got == responses.count()


def test_uploads_of_the_same_name_stay_apart(spark):
    src, dst = _tmp(), os.path.join(_tmp(), "out")
    # Made-up uploads: a header and one row each.
    for folder, order in (("a", 7), ("b.old", 8)):
        os.mkdir(os.path.join(src, folder))
        with open(os.path.join(src, folder, "orders+1.csv"), "w") as f:
            f.write(f"Region,Country\nR,C,T,Online,C,3/1/2020,{order},2/28/2020,5,1.00,0.50,8.00,4.00,1.00\n")
    tq.sales_etl_job(spark, src, dst)
    for folder, order in (("a", 7), ("b.old", 8)):
        lines = open(os.path.join(dst, folder, "orders+1-et.csv")).read().splitlines()
        assert len(lines) == 2 and f",{order}," in lines[1]
    with pytest.raises(FileExistsError):
        tq.sales_etl_job(spark, src, dst)
    assert not [name for name in os.listdir(dst) if name.startswith("_staging")]


def test_spec_file_hides_and_averages_columns(spark):
    """Made-up runs: hidden attributes lose their averages, all other numbers have one."""
    from runscope.plans.report import report_tables
    from runscope.sources.run_files import RUN_SCHEMA

    runs = [{"record_id": k, "version": "1", "file_path": str(k), "cpu_type": "X", "runtime": 1.125 * k, "round_trip_time": 9.0, "cpu_cores": k, "start_time": k, "end_time": k + 5} for k in (1, 2)]
    records = spark.createDataFrame([tuple(r.get(c) for c in RUN_SCHEMA.names) for r in runs], RUN_SCHEMA)
    spec = ReportSpec.from_json(json.dumps({"outputGroups": ["cpuType", "zAll"], "showAsSum": ["runtime", "cpuCores"], "showAsList": ["cpuCores"], "ignoreFromAll": ["startTime"], "ignoreFromGroups": ["endTime"], "ignoreByGroup": {"cpuType": ["runtime"]}}))
    tables = report_tables(records, spec)
    everything, by_cpu = tables["group_z_all"], tables["group_cpu_type"]
    assert {"avg_round_trip_time", "avg_latency", "avg_runtime_overlap", "sum_runtime", "cpu_cores_list"} <= set(everything.columns)
    assert not {"avg_start_time", "avg_end_time", "avg_runtime", "avg_cpu_cores", "sum_cpu_cores"} & set(everything.columns)
    assert set(everything.columns) - set(by_cpu.columns) == {"sum_runtime"}
    assert str(everything.first().sum_runtime) == "3.375000"


def test_two_jobs_never_get_one_name(spark):
    from runscope.plans.report import claimed_path

    path = os.path.join(_tmp(), "report")
    assert [claimed_path(spark, path), claimed_path(spark, f"file:{path}"), claimed_path(spark, path)] == [path, f"file:{path}-1", f"{path}-2"]


def test_numbering_lines_takes_few_tasks(spark):
    from runscope.sources.sales_files import read_sales_lines

    src = _tmp()
    for name in ("a", "b"):
        with open(os.path.join(src, f"{name}.csv"), "w") as f:
            f.write("".join(f"line {k}\n" for k in range(500)))
    context, shuffles = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    context.setJobGroup("numbering", "numbering")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        rows = read_sales_lines(spark, src).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(rows) == 1000 and all(r.line == f"line {r.line_no}" for r in rows)
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("numbering") for s in status.getJobInfo(job).stageIds}
    assert sum(status.getStageInfo(s).numTasks for s in stages if status.getStageInfo(s)) < 100
