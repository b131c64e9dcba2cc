"""Checks on put records."""

from quiver.operators import records as R


def test_checking_puts_does_not_gather_a_collection(spark):
    puts = spark.createDataFrame(
        [(i, 1, i, "a" if i else "b", f"k{i}", ([1.0] * (2 + (i == 3)), None), "{}", 5) for i in range(5)],
        "put_id bigint, request_id bigint, position int, collection string, key string, data struct<float32: array<float>, vector: array<float>>, "
        "metadata string, received_at bigint")
    specs = spark.createDataFrame([("a", 2)], "collection string, dimension int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent whole
    try:
        checked = R.validated_puts(puts, specs)
        assert "BroadcastHashJoin" in checked._jdf.queryExecution().executedPlan().toString()
        assert {r["put_id"]: r["valid"] for r in checked.collect()} == {0: True, 1: True, 2: True, 3: False, 4: True}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
