"""A name that a third of all requests share is spread over tasks."""

from pyspark.sql import functions as F

from meterflow.operators.lookup import lookup_exact

SMALL_SHUFFLES = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_hot_name_is_split(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_SHUFFLES}
    try:
        for key, value in SMALL_SHUFFLES.items():
            spark.conf.set(key, value)
        directory = spark.range(2000).select("id", F.concat(F.lit("City"), "id").alias("name"), F.lit("XX").alias("country_code"))
        city = F.when(F.col("id") % 3 == 0, "CITY7").otherwise(F.concat(F.lit("city"), F.col("id") % 2000))
        found = lookup_exact(spark.range(0, 60000, 1, 8).select(F.col("id").alias("seq"), city.alias("city")), directory)
        assert len(found.collect()) == 60000
        assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
