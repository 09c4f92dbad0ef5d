"""Reading tables in small pieces and writing them into folders."""

from tarmac.sources.tables import open_folders, small_reads


def test_small_reads_split_files_and_end(spark, tmp_path):
    spark.range(400_000).coalesce(1).write.option("parquet.block.size", 200_000).parquet(str(tmp_path / "rows"))
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    with small_reads(spark, "100k"):
        assert spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() > 8
    assert spark.conf.get(name) == before


def test_rows_are_not_sorted_for_open_folders(spark, tmp_path):
    spark.sql(f"CREATE TABLE by_part (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}'")
    try:
        insert = "INSERT INTO by_part SELECT id, id % 3 FROM range(1000)"
        plan = lambda: spark.sql(f"EXPLAIN {insert}").first()[0]
        assert "Sort" in plan()
        with open_folders(spark):
            assert "Sort" not in plan()
            spark.sql(insert)
        assert "Sort" in plan()
        counts = spark.read.parquet(str(tmp_path)).groupBy("part").count().collect()
        assert sorted(map(tuple, counts)) == [(0, 334), (1, 333), (2, 333)]
    finally:
        spark.sql("DROP TABLE by_part")
