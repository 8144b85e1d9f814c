"""Keys that are stored already are left out while repeats are removed, in one shuffle."""

from registrolake.operators.relational import dedup_keep_first


def test_stored_keys_are_left_out_without_a_second_shuffle(spark):
    schema = "cnpj string, documento string, linha int"
    rows = spark.createDataFrame([("1", None, 2), ("1", None, 1), ("1", "a", 3), ("2", "a", 4),
                                  ("2", "a", 5), (None, "a", 6)], schema)
    stored = spark.createDataFrame([("1", None, 9), ("1", None, 9), (None, "a", 9)], schema)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Large tables are not broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for keep, line in (("first", 4), ("last", 5)):
            left = dedup_keep_first(rows, ("cnpj", "documento"), ("linha",), keep, stored)
            assert sorted(map(tuple, left.collect())) == [("1", "a", 3), ("2", "a", line)]
            plan = left._jdf.queryExecution().sparkPlan().toString()
            assert "Join" not in plan and left.columns == rows.columns
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
