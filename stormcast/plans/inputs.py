"""Shared inputs of the jobs: the landed tables of one data folder and the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcast.operators.cleaning import clean_observations, differing_ties
from stormcast.operators.stations import ingest_stations
from stormcast.session import output_dir
from stormcast.sources.tables import read_table


class Inputs:
    """Lazily built DataFrames over the tables of ``data_dir``.

    Each property returns the same DataFrame object on every call, so one job
    that uses an input twice plans one scan and Spark can reuse its exchange.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def pin(self, name: str, path: str) -> DataFrame:
        """Write the derived frame ``name`` to ``path`` and serve later uses from the written copy.

        Jobs that must persist a stage table call this before building anything
        on top of it, so the stage is computed once and its lineage is cut.
        """
        df = getattr(self, name)
        df.write.parquet(path)
        self._cache[name] = self.spark.read.parquet(path)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return self._memo(f"table:{name}", lambda: read_table(self.spark, self.data_dir, name))

    @property
    def records(self) -> DataFrame:
        return self.table("daily_records")

    @property
    def inventory(self) -> DataFrame:
        return self.table("station_inventory")

    @property
    def stations(self) -> DataFrame:
        return self._memo("stations", lambda: ingest_stations(self.inventory))

    @property
    def delivery_ties(self) -> DataFrame:
        """Deliveries that landed together with different contents, found once and written."""
        def build():
            path = output_dir(self.spark, "delivery_ties")
            differing_ties(self.records).write.parquet(path)
            return self.spark.read.parquet(path)
        return self._memo("delivery_ties", build)

    @property
    def panel(self) -> DataFrame:
        return self._memo("panel", lambda: clean_observations(self.records, self.stations, self.delivery_ties))
