"""Reading the corpus tables and writing intermediate ones where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.session import output_dir


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back, which ends its lineage.

    Later steps reread the files, so a lost executor costs only the tasks that ran there.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """The rows that meet a condition on costly computed columns.

    Spark moves a plain filter below the projections that made those columns, and
    there writes their expressions out for every mention. It leaves a generator in place.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct("*")))))
