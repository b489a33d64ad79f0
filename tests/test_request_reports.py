"""Answering analysts' requests writes the checks (with reasons) and one report file per valid
request, each numbered from 0 in report order."""

import pytest
from pyspark.sql import functions as F

from cardledger.plans import jobs, queries
from cardledger.session import fresh_folder
from cardledger.sources.csv_files import read_report_csv
from cardledger.sources.tables import read_feed
from tests.frames import feeds_dir


@pytest.fixture(scope="module")
def answered(spark):
    d = feeds_dir("sf0.001")
    out = fresh_folder(spark, "requests-test")
    wh = queries.LoadedWarehouse(spark, d)
    findings = jobs.answer_requests(out, wh.facts(), wh.card_register, read_feed(spark, d, "report_requests"), queries.REPORT_NOW)
    return out, findings.cache()


def test_rejected_requests_are_recorded(spark, answered):
    out, _ = answered
    checks = {r["request_id"]: (r["status"], r["reason"]) for r in spark.read.parquet(f"{out}/request_checks").collect()}
    assert len(checks) == 22
    rejected = {k: v for k, v in checks.items() if v[0] == "rejected"}
    assert rejected and all(reason in ("bad start", "bad end") for _, reason in rejected.values())


def test_each_valid_request_has_its_numbered_file(spark, answered):
    out, findings = answered
    valid = [r["request_id"] for r in spark.read.parquet(f"{out}/request_checks").where("status = 'valid'").collect()]
    for request_id in valid[:5]:
        written = read_report_csv(spark, f"{out}/reports/request_id={request_id}").orderBy("index").collect()
        expected = findings.where(F.col("request_id") == request_id).orderBy("fraud_dt", "client_id", "fraud_type").collect()
        assert [r["index"] for r in written] == list(range(len(expected)))
        assert [(r["Client_ID"], r["FRAUD_TYPE"]) for r in written] == [(r["client_id"], r["fraud_type"]) for r in expected]
        assert [r["FRAUD_DT"] for r in written] == [r["fraud_dt"].strftime("%Y-%m-%d %H:%M:%S") for r in expected]


def _lines(folder: str) -> list[str]:
    import glob
    import os

    out = []
    for part in sorted(glob.glob(os.path.join(folder.removeprefix("file:"), "part-*.csv"))):
        with open(part) as fh:
            out.extend(fh.read().splitlines())
    return out


def test_report_file_header_and_empty_report(spark):
    from cardledger.schemas import REPORT
    from cardledger.sources.csv_files import write_report_csv

    folder = fresh_folder(spark, "empty-report")
    write_report_csv(spark.createDataFrame([], REPORT), folder)
    assert _lines(folder) == [",FRAUD_DT,Client_ID,FRAUD_TYPE,REPORT_DT"]

    import datetime as dt

    rows = [(dt.datetime(2018, 1, 2, 3, 4, 5), 7, "expired card", dt.datetime(2019, 2, 1))]
    folder = fresh_folder(spark, "one-report")
    write_report_csv(spark.createDataFrame(rows, REPORT), folder)
    lines = _lines(folder)
    assert lines[0] == ",FRAUD_DT,Client_ID,FRAUD_TYPE,REPORT_DT"
    assert "0,2018-01-02 03:04:05,7,expired card,2019-02-01 00:00:00" in lines


def test_requests_without_findings_share_one_write(spark):
    import datetime as dt

    from cardledger.schemas import REPORT
    from cardledger.sources.csv_files import write_report_csvs

    rows = [(dt.datetime(2018, 1, d, 3), d, "expired card", dt.datetime(2019, 2, 1)) for d in (2, 1)]
    findings = spark.createDataFrame(rows, REPORT).withColumn("request_id", F.lit(3).cast("long"))
    jobs_run = []
    for n in (5, 25):
        folder, group = fresh_folder(spark, "many-reports"), f"reports-{n}"
        spark.sparkContext.setJobGroup(group, group)
        write_report_csvs(findings, spark.range(n).withColumnRenamed("id", "request_id"), "request_id", folder)
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        headers = [_lines(f"{folder}/request_id={i}") for i in range(n) if i != 3]
        assert headers == [[",FRAUD_DT,Client_ID,FRAUD_TYPE,REPORT_DT"]] * (n - 1)
        assert [r["Client_ID"] for r in read_report_csv(spark, f"{folder}/request_id=3").orderBy("index").collect()] == [1, 2]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_run[0] == jobs_run[1] > 0


def test_overlapping_periods_each_get_the_report_of_their_own(spark):
    """Uses at midnight, at the edges of periods and in the last day before an end, on random cards."""
    import datetime as dt
    import random

    from cardledger.operators import fraud

    rng = random.Random(5)
    first = dt.datetime(2018, 5, 1)
    moments = [(first + dt.timedelta(hours=6 * h), u, c) for h in range(40) for u in (1, 2) for c in (0, 1)]
    rows = [(*m, rng.choice(["Rome", "Oslo", "ONLINE", None])) for m in rng.sample(moments, 90)]
    facts = spark.createDataFrame(rows, "transaction_time timestamp_ntz, user_id long, card_index int, merchant_city string")
    cards = spark.createDataFrame([(1, 0, "5/2018"), (2, 1, "04/2018")], "user_id long, card_index int, expires string")
    days = [dt.date(2018, 5, 1) + dt.timedelta(days=d) for d in range(11)]
    bounds = [(1, days[0], days[10]), (2, days[2], days[5]), (3, days[4], days[5]), (4, days[3], days[8]), (5, days[6], days[6]), (6, days[7], days[2])]
    periods = spark.createDataFrame(bounds, "n int, start_date date, end_date date")
    uses = fraud.uses_in_periods(facts, periods)
    got = fraud.findings_per_period(uses, cards, periods, queries.REPORT_NOW, ["n"]).collect()
    expected = [
        (n, *r) for n, start, end in bounds for r in fraud.fraud_report(facts, cards, start, end, queries.REPORT_NOW).collect()
    ]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert {r["n"] for r in got} >= {1, 2, 4}
