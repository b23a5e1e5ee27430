import uuid

from pyspark.sql import functions as F

from tripkit.operators.jdbc import read_jdbc_partitioned, write_jdbc_batched
from tripkit.sources.tables import latest_downloads, read_table


def test_jdbc_round_trip_keeps_every_row(spark, sf0001):
    # In-process Derby database: no server, gone when the JVM exits.
    url = f"jdbc:derby:memory:trips_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    trips = latest_downloads(read_table(spark, sf0001, "yellow_trips")) \
        .where(F.col("source_file") == "yellow_tripdata_2024-01.parquet") \
        .select("VendorID", "PULocationID", "DOLocationID", "fare_amount", "total_amount")
    write_jdbc_batched(trips, url, "TRIPS", props, batch_size=100, max_connections=2)
    write_jdbc_batched(trips, url, "TRIPS", props, batch_size=100, max_connections=2)
    back = read_jdbc_partitioned(spark, url, "TRIPS", props, "PULocationID", 1, 266, 4)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, trips.collect()))
