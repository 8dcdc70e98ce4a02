"""Ranking inside groups: range partitions agree with a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.operators.ranking import previous_within, quantiles_within, rank_within


def sample(spark):
    # One hot group holding most rows, several small ones, and many tied keys.
    hot = [("hot", i % 50, i) for i in range(3000)]
    small = [(f"g{g}", i % 3, i) for g in range(20) for i in range(7)]
    return spark.createDataFrame(hot + small, "grp string, k int, v int").repartition(6)


def expected(df, method):
    window = Window.partitionBy("grp").orderBy(F.col("k").desc(), F.col("v"))
    fn = F.row_number() if method == "row_number" else F.rank()
    return sorted(map(tuple, df.withColumn("r", fn.over(window).cast("int")).collect()))


def test_rank_within_matches_window(spark):
    df = sample(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = sorted(map(tuple, rank_within(df, ["grp"], [F.col("k").desc(), F.col("v")], "r").collect()))
    assert got == expected(df, "row_number")


def test_rank_within_with_ties(spark):
    df = sample(spark).drop("v").withColumn("v", F.lit(0))
    got = sorted(map(tuple, rank_within(df, ["grp"], [F.col("k").desc()], "r", method="rank")
                     .select("grp", "k", "v", "r").collect()))
    window = Window.partitionBy("grp").orderBy(F.col("k").desc())
    want = sorted(map(tuple, df.withColumn("r", F.rank().over(window).cast("int")).select("grp", "k", "v", "r").collect()))
    assert got == want


def test_previous_within_matches_window(spark):
    df = sample(spark).withColumn("v", F.col("v") * 10 + F.col("k"))
    window = Window.partitionBy("grp").orderBy("k", "v")
    want = sorted(map(tuple, df.select("*", F.lag("v").over(window).alias("previous_v")).collect()))
    assert sorted(map(tuple, previous_within(df, ["grp"], ["k", "v"], ["v"]).collect())) == want


def test_quantiles_work_out_their_values_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    def count(value):
        worked_out.add(1)
        return value

    counted = F.udf(count, "long").asNondeterministic()
    frame = spark.range(100).select(F.lit("a").alias("k"), counted("id").alias("v"))
    assert [tuple(r) for r in quantiles_within(frame, ["k"], "v", {"half": 50}).collect()] == [("a", 100, 49)]
    assert worked_out.value == 100
