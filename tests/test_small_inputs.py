"""Only small inputs are spread over more tasks than they scan in."""

from registrolake.sources import tables


def test_large_files_are_not_shuffled_to_spread_them(spark, scratch, monkeypatch):
    path = f"{scratch}/with space"
    spark.range(1000).coalesce(1).write.parquet(path)
    stored = spark.read.parquet(path)
    assert tables.spread_small_input(stored, 4).rdd.getNumPartitions() == 4
    monkeypatch.setattr(tables, "SMALL_BYTES", 100)
    assert tables.spread_small_input(stored, 4).rdd.getNumPartitions() == 1
