"""Settings that keep cleaning fast and its tasks small."""
from ledgerline import session


def bytes_of(spark, key):
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))


def test_jobs_compile_what_they_generate_and_read_small_splits(spark):
    session.configure(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
    assert bytes_of(spark, "spark.sql.files.maxPartitionBytes") <= 8 << 20


def test_shuffles_start_with_many_partitions(spark):
    few = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, least in ((few, 200), ("900", 900)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            session.configure(spark)
            assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= least
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", few)
