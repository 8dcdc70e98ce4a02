"""Session settings keep what one task holds small, however large the tables are."""

from pyspark.sql import functions as F


def test_large_shuffles_are_read_in_small_parts(spark):
    wide = spark.range(3_000_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))  # about 200 MB
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    parts = wide.repartition("k").select(F.spark_partition_id().alias("p")).groupBy("p").count()
    largest = parts.agg(F.max("count")).first()[0]
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert largest * 64 < 16 << 20
