from tests.compare import assert_same_rows
from tripkit.plans import layer_jobs
from tripkit.plans.reference_sql import reference_sql


def test_stage_trips_matches_reference(spark, sf001):
    assert_same_rows(layer_jobs.run_stage_trips(spark, sf001), sf001, reference_sql("staged_trips"))


def test_daily_trip_report_matches_reference(spark, sf001):
    df = layer_jobs.run_daily_trip_report(spark, sf001)
    assert_same_rows(df, sf001, reference_sql("daily_trip_report"), ordered=True)


def test_monthly_zone_revenue_matches_reference(spark, sf001):
    df = layer_jobs.run_monthly_zone_revenue(spark, sf001)
    assert_same_rows(df, sf001, reference_sql("monthly_zone_revenue"))
