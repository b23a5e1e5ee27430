"""Nothing of the input is left out silently, and failures are not taken for its end."""

import io
import urllib.error

import pytest
from pyspark.sql import functions as F

from tripkit.plans import analytics, jobs
from tripkit.sources import paged_api
from tripkit.sources.api_pages import page_records, read_pages


def test_row_count_includes_a_month_file_that_arrives_later(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    july = (trips.where("source_file = 'yellow_tripdata_2024-06.parquet'")
            .withColumn("source_file", F.lit("yellow_tripdata_2024-07.parquet")))
    trips.unionByName(july).write.parquet(f"{tmp_path}/yellow_trips.parquet")
    before, after = (jobs.trip_row_count(spark, d).first()[0] for d in (sf0001, str(tmp_path)))
    assert after == before + july.count()


def test_a_truncated_page_fails_the_load(spark):
    pages = spark.createDataFrame([(1, '[{"Fare_Amt": 1.0}]'), (2, '[{"Fare_Amt": 2.'), (3, '[{"Fare_Amt": 3.0}]')],
                                  "page_number long, body string")
    read, stop = read_pages(pages)
    assert stop == 4
    with pytest.raises(Exception, match="no JSON array on page 2"):
        page_records(read).collect()


@pytest.mark.parametrize("code, status", [(404, "end"), (503, "failed")])
def test_only_a_page_that_is_not_found_ends_a_live_load(monkeypatch, code, status):
    def refuse(url, timeout):
        raise urllib.error.HTTPError(url, code, "refused", {}, io.BytesIO())

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", refuse)
    assert paged_api.fetch_page("http://api.invalid/1") == (status, None, None, None)


def test_zones_with_equal_revenue_are_ranked_by_name(spark):
    rows = [("B", 0.1), ("B", 0.2), ("A", 0.3), ("C", 0.4)]
    mart = spark.createDataFrame(rows, "pickup_zone string, revenue_monthly_total_amount double").withColumns(
        {"service_type": F.lit("Green"), "revenue_month": F.lit("2024-03-01").cast("date")})
    assert [r["pickup_zone"] for r in analytics.zone_revenue_ranking(mart).collect()] == ["C", "A", "B"]
