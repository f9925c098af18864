"""Composite inputs shared by many jobs: labelled panel, national and regional panels, features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcast.functions.parse import strict_date
from stormcast.operators import curation as C
from stormcast.operators import grid as G
from stormcast.operators import labeling as L
from stormcast.operators import quality as Q
from stormcast.operators import spatial as SP
from stormcast.operators.series import split_ahead_columns
from stormcast.operators.stations import canonical_provinces
from stormcast.plans.features import CATEGORICAL, KEYS, TARGETS, TODAY_FLAGS, build_feature_table
from stormcast.plans.inputs import Inputs
from stormcast.session import output_dir
from stormcast.sources.files import write_by_station

NATIONAL_COLUMNS = ["date", "station_id", "name", "province", "tmean", "tmax", "tmin", "wind", "gust", "rh_mean",
                    "precip", "pressure_max", "pressure_min", "year", "month", "day", "doy", "altitude", "lon", "lat",
                    "pressure_mean", "mslp_mean", "mslp_max", "mslp_min"]
REGIONAL_COLUMNS = [c for c in NATIONAL_COLUMNS if c not in ("pressure_max", "pressure_min", "pressure_mean")] + ["source"]


class Pipeline(Inputs):
    """The landed tables of one data folder plus the derived tables most jobs start from."""

    @property
    def thresholds(self) -> DataFrame:
        return self._memo("thresholds", lambda: L.daily_thresholds(self.panel))

    @property
    def labelled(self) -> DataFrame:
        return self._memo("labelled", lambda: L.label_extremes(self.panel, self.thresholds))

    @property
    def completeness(self) -> DataFrame:
        return self._memo("completeness", lambda: Q.station_completeness(self.panel, self.stations))

    @property
    def grid(self) -> DataFrame:
        return self._memo("grid", lambda: G.combine_grid_shards(self.table("grid_shards")))

    @property
    def climate(self) -> DataFrame:
        return self._memo("climate", lambda: SP.climate_class(
            self.stations, self.table("climate_raster"), self.table("climate_legend")))

    def panel_years(self) -> tuple[int, int]:
        """First and last year of the panel; the days of the raw records give them without any cleaning."""
        if "panel_years" not in self._cache:
            year = F.year(strict_date("fecha"))
            p = self.records.agg(F.min(year).alias("a"), F.max(year).alias("b")).first()
            self._cache["panel_years"] = (p["a"], p["b"])
        return self._cache["panel_years"]

    def grid_days(self) -> tuple:
        if "grid_days" not in self._cache:
            day = F.to_date("valid_time")
            daily = self.table("grid_shards").filter(F.col("shard").contains(G.DAILY_SHARD))
            g = daily.agg(F.min(day).alias("a"), F.max(day).alias("b")).first()
            self._cache["grid_days"] = (g["a"], g["b"])
        return self._cache["grid_days"]

    def region_years(self) -> tuple[int, int]:
        first, last = self.panel_years()
        grid_first, grid_last = self.grid_days()
        return max(first, grid_first.year), min(last, grid_last.year)

    @property
    def national(self) -> DataFrame:
        def build():
            _, rows = C.select_stations(self.panel, self.completeness)
            return C.add_sea_level_pressure(canonical_provinces(rows)).select(*NATIONAL_COLUMNS)
        return self._memo("national", build)

    @property
    def scoped(self) -> DataFrame:
        def build():
            first, last = self.region_years()
            return C.scope_region(self.panel, first, last)
        return self._memo("scoped", build)

    @property
    def region_observed(self) -> DataFrame:
        """Scoped rows with sea-level pressure, converted to grid units."""
        return self._memo("region_observed", lambda: C.to_grid_units(C.add_sea_level_pressure(self.scoped)))

    @property
    def region_attrs(self) -> DataFrame:
        return self._memo("region_attrs", lambda: G.station_attributes(self.scoped))

    @property
    def region_spine(self) -> DataFrame:
        def build():
            first, last = self.region_years()
            return G.calendar_spine(self.scoped, f"{first}-01-01", f"{last}-12-31")
        return self._memo("region_spine", build)

    @property
    def region_grid(self) -> DataFrame:
        """Grid measures at the region's stations on every region spine day."""
        return self._memo("region_grid", lambda: G.grid_at_stations(self.region_spine, self.region_attrs, self.grid))

    @property
    def region_missing(self) -> DataFrame:
        return self._memo("region_missing", lambda: G.missing_days(self.region_spine, self.scoped))

    @property
    def regional(self) -> DataFrame:
        def build():
            filled = G.fill_missing_values(self.region_observed, self.region_grid)
            observed = filled.withColumn("source", F.lit("station")).select(*REGIONAL_COLUMNS)
            grid_rows = G.fill_missing_days(self.region_missing, self.region_grid, self.region_attrs)
            return observed.unionByName(grid_rows.select(*REGIONAL_COLUMNS))
        return self._memo("regional", build)

    @property
    def source_pairs(self) -> DataFrame:
        return self._memo("pairs", lambda: G.paired_sources(self.region_observed, self.region_grid))

    @property
    def all_spine(self) -> DataFrame:
        def build():
            first, last = self.panel_years()
            return G.calendar_spine(self.panel, f"{first}-01-01", f"{last}-12-31")
        return self._memo("all_spine", build)

    @property
    def feature_input(self) -> DataFrame:
        """Labelled panel with sea-level pressure and the station's climate class."""
        def build():
            lab = C.add_sea_level_pressure(self.labelled)
            cls = self.climate.select("station_id", "climate_class", "climate_main")
            return lab.join(cls, "station_id", "left")
        return self._memo("feature_input", build)

    @property
    def feature_plan(self) -> DataFrame:
        """The feature table as a plan, for jobs that pass over it once: columns they leave out are never computed."""
        return self._memo("feature_plan", lambda: build_feature_table(self.feature_input))

    @property
    def features(self) -> DataFrame:
        """The feature table, written once to the checkpoint folder and read back to cut lineage.

        Each row's later splits are stored with it, for experiments.
        """
        def build():
            return write_by_station(self.feature_plan.withColumns(split_ahead_columns()), output_dir(self.spark, "features"))
        return self._memo("features", build)

    @property
    def weather_features(self) -> DataFrame:
        """The feature table as a plan with empty climate columns, for jobs that don't use the climate."""
        return self._memo("weather_features", lambda: build_feature_table(C.add_sea_level_pressure(self.labelled)))

    def feature_columns(self, *columns: str) -> DataFrame:
        """Keys, split and the given columns of the feature table, written once and read back; no others are computed."""
        def build():
            plan = self.feature_plan if {*columns} & {*CATEGORICAL} else self.weather_features
            ahead = split_ahead_columns() if {*columns} & {*TARGETS} else {}
            chosen = plan.select(*dict.fromkeys([*KEYS, "split", *columns])).withColumns(ahead)
            return write_by_station(chosen, output_dir(self.spark, "feature_columns"))
        return self._memo(f"feature_columns:{columns}", build)

    @property
    def flags_and_targets(self) -> DataFrame:
        """Today's flags and all targets."""
        return self.feature_columns(*TODAY_FLAGS, *TARGETS)
