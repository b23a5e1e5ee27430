import hashlib
import json
import os
import tempfile

from pyspark.sql import functions as F

from tripkit.operators.tables import read_parquet_table
from tripkit.plans.api import API_TRIP_SCHEMA, load_api_from_url
from tripkit.session import new_run_dir
from tripkit.sources import paged_api


def _write_pages(pages):
    """Lay the answers of an API out as files; text is written as it is."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for number, answer in pages.items():
        with open(os.path.join(folder, f"page_{number}.json"), "w") as fh:
            fh.write(answer if isinstance(answer, str) else json.dumps(answer))
    return "file://" + folder + "/page_{page}.json"


# A made-up trip object for these tests.
TRIP = {"vendor_name": "VTS", "Trip_Pickup_DateTime": "2009-06-01 00:01:00",
        "Trip_Dropoff_DateTime": "2009-06-01 00:11:00", "Payment_Type": "Credit", "Tip_Amt": 1.5}


def _load(spark, url, table):
    return {r.page_number: r for r in
            load_api_from_url(spark, url, table, new_run_dir(spark, "test_api_pages")).collect()}


def test_pages_are_read_until_the_first_empty_or_missing_one(spark, monkeypatch):
    monkeypatch.setattr(paged_api, "FIRST_WAVE", 2)
    monkeypatch.setattr(paged_api, "PAGES_PER_TASK", 1)
    pages = {n: [dict(TRIP, Tip_Amt=float(n))] * 2 for n in range(1, 6)}
    for end in ({6: [], 7: [TRIP]}, {7: [TRIP], 9: "no JSON"}):  # what follows the end is never loaded
        table = f"{new_run_dir(spark, 'test_api')}/trips"
        report = _load(spark, _write_pages(pages | end), table)
        assert {n: (r.status, r.num_records) for n, r in report.items()} == {n: ("data", 2) for n in range(1, 6)}
        assert report[3].body_md5 == hashlib.md5(json.dumps(pages[3]).encode()).hexdigest()
        tips = sorted(r.tip_amt for r in read_parquet_table(spark, table, API_TRIP_SCHEMA).collect())
        assert tips == sorted([float(n) for n in range(1, 6)] * 2)


def test_a_failed_page_is_no_end_and_keeps_the_table(spark):
    table = f"{new_run_dir(spark, 'test_api')}/trips"
    _load(spark, _write_pages({1: [TRIP]}), table)
    whole = json.dumps([TRIP])
    broken = {2: whole[:20], 3: whole + " []", 4: '{"a": 1}', 5: ""}
    report = _load(spark, _write_pages({1: [TRIP, TRIP], **broken, 6: [TRIP]}), table)
    assert [report[n].status for n in range(1, 7)] == ["data"] + ["failed"] * 4 + ["data"]
    assert report[2].num_records is None and report[2].body_md5 == hashlib.md5(whole[:20].encode()).hexdigest()
    assert read_parquet_table(spark, table, API_TRIP_SCHEMA).agg(F.count("*")).first()[0] == 1


def test_no_page_at_all(spark):
    table = f"{new_run_dir(spark, 'test_api')}/trips"
    assert _load(spark, _write_pages({1: []}), table) == {}
    assert read_parquet_table(spark, table, API_TRIP_SCHEMA).count() == 0
