"""Shuffles of a grown table begin with more partitions, so that each stays small enough to sort in memory."""

from claimflow.sources import tables


def test_shuffles_follow_the_size_of_the_table(spark, tmp_path, monkeypatch):
    spark.range(5000).write.parquet(str(tmp_path / "large.parquet"))
    spark.range(5).write.parquet(str(tmp_path / "small.parquet"))
    monkeypatch.setattr(tables, "STORED_BYTES_PER_PARTITION", 500)
    before = spark.conf.get(tables.FIRST_PARTITIONS, None)
    try:
        tables.read_table(spark, str(tmp_path), "large")
        first = int(spark.conf.get(tables.FIRST_PARTITIONS))
        assert first >= 5000 * 4 / 500 / 2
        tables.read_table(spark, str(tmp_path), "small")
        assert int(spark.conf.get(tables.FIRST_PARTITIONS)) == first
    finally:
        spark.conf.unset(tables.FIRST_PARTITIONS) if before is None else spark.conf.set(tables.FIRST_PARTITIONS, before)
