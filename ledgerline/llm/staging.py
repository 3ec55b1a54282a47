"""Steps whose result is read more than once are written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import run_dir


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later reads do not depend on executors that computed it, so a lost executor costs one read.
    """
    path = f"{run_dir(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def once(udf):
    """A function that Spark evaluates once a row, also where several columns are derived from its result.

    Otherwise the optimiser copies the call into each of these columns.
    """
    return udf.asNondeterministic()
