"""One function per job, each taking (spark, data_dir) and returning its result DataFrame.

``data_dir`` holds the landed tables as Parquet (``daily_records``,
``station_inventory``, ``grid_shards``, ``climate_raster``, ``climate_legend``).
Jobs that must persist a stage table write it under the session's checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.operators import cleaning as CL
from stormcast.operators import climatology as CM
from stormcast.operators import curation as C
from stormcast.operators import distributions as D
from stormcast.operators import grid as G
from stormcast.operators import labeling as L
from stormcast.operators import metrics as M
from stormcast.operators import preprocessing as PP
from stormcast.operators import quality as Q
from stormcast.operators import ranking as R
from stormcast.operators import series as S
from stormcast.operators import spatial as SP
from stormcast.operators.stations import province_spellings
from stormcast.plans import features as FT
from stormcast.plans import reports as RP
from stormcast.plans import search as SE
from stormcast.plans.pipelines import Pipeline
from stormcast.session import output_dir
from stormcast.sources import files as FS
from stormcast.sources.delivery_log import compact_log
from stormcast.sources.tables import RAW_RECORD_SCHEMA, table_path

WEATHER_COLUMNS = [c for c in FT.CURATED if c not in (*FT.KEYS, *FT.CATEGORICAL)]


def _key(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("station_id", "date", *cols)


def _raw_key(pipe: Pipeline) -> DataFrame:
    """Latest delivery per record key, typed, without the station join."""
    return CL.parsed_fields(CL.latest_deliveries(pipe.records, pipe.delivery_ties))


def _written(spark, data_dir, *stages: str) -> Pipeline:
    """The tables with the given derived frames written in order, for jobs whose later steps start from them repeatedly."""
    p = Pipeline(spark, data_dir)
    for stage in stages:
        p.pin(stage, output_dir(spark, stage))
    return p


# Cleaning -----------------------------------------------------------------

def clean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _raw_key(Pipeline(spark, data_dir))
    return _key(t, "tmean", "tmax", "tmin", "wind", "gust", "sunshine", "pressure_max", "pressure_min",
                "rh_mean", "rh_max", "rh_min")


def clean_precipitation(spark, data_dir):
    return _key(_raw_key(Pipeline(spark, data_dir)), "precip", "precip_trace", "precip_accumulated")


def clean_event_times(spark, data_dir):
    return _key(_raw_key(Pipeline(spark, data_dir)), "tmax_minute", "tmin_minute", "gust_minute", "rh_max_minute",
                "rh_min_minute", "pressure_max_minute", "pressure_min_minute", "tmax_multiple", "tmin_multiple",
                "rh_max_multiple", "rh_min_multiple", "pressure_max_multiple", "pressure_min_multiple")


def clean_wind_direction(spark, data_dir):
    return _key(_raw_key(Pipeline(spark, data_dir)), "gust_dir", "gust_dir_multiple")


def calendar_parts(spark, data_dir):
    return _key(_raw_key(Pipeline(spark, data_dir)), "year", "month", "day", "doy")


def clean_coordinates(spark, data_dir):
    return Pipeline(spark, data_dir).stations.select("station_id", "lat", "lon")


def canonical_provinces(spark, data_dir):
    p = Pipeline(spark, data_dir)
    return province_spellings(p.records, p.inventory)


def ingest_stations(spark, data_dir):
    return Pipeline(spark, data_dir).stations


def ingest_observations(spark, data_dir):
    """Raw records with the declared all-string schema, absent keys as nulls."""
    return Pipeline(spark, data_dir).records


def clean_observations(spark, data_dir):
    return Pipeline(spark, data_dir).panel


def build_clean_observations(spark, data_dir):
    """The clean panel, written partitioned by year and read back."""
    p = Pipeline(spark, data_dir)
    path = output_dir(spark, "clean_panel")
    return FS.write_partitioned(p.panel, path, "year")


def narrow_types(spark, data_dir):
    """The narrowest stored type per panel column; the narrowed panel is written alongside."""
    p = Pipeline(spark, data_dir)
    panel = FS.write_partitioned(p.panel, output_dir(spark, "panel_for_narrowing"), "year")
    schema = CL.narrow_schema(panel)
    rows = [(r["column"], r["stored_type"]) for r in schema.collect()]
    CL.narrow_types(panel, rows).write.parquet(output_dir(spark, "narrow_panel"))
    return schema


def csv_roundtrip(spark, data_dir):
    p = Pipeline(spark, data_dir)
    return FS.csv_roundtrip(p.completeness, output_dir(spark, "completeness_csv"))


def parquet_roundtrip(spark, data_dir):
    p = Pipeline(spark, data_dir)
    return FS.write_partitioned(p.panel, output_dir(spark, "panel_roundtrip"), "year")


# Thresholds and labels ----------------------------------------------------

def daily_thresholds(spark, data_dir):
    """Calendar-day thresholds; those over each station's whole history are written beside them as a stage table."""
    measures = Pipeline(spark, data_dir).panel.select("station_id", "date", "year", *L.EXTREME_VARIABLES)
    path = output_dir(spark, "threshold_measures")
    measures.write.parquet(path)
    measures = spark.read.parquet(path)
    L.global_thresholds(measures).write.parquet(output_dir(spark, "global_thresholds"))
    return L.daily_thresholds(measures)


def approx_daily_thresholds(spark, data_dir):
    return L.daily_thresholds(Pipeline(spark, data_dir).panel, accuracy=10000)


def global_thresholds(spark, data_dir):
    return L.global_thresholds(Pipeline(spark, data_dir).panel)


def label_extremes(spark, data_dir):
    """The labelled panel; the threshold table and the labelled panel are written first."""
    p = Pipeline(spark, data_dir)
    p.pin("thresholds", output_dir(spark, "thresholds"))
    return FS.write_partitioned(p.labelled, output_dir(spark, "labelled"), "year")


def label_global_extremes(spark, data_dir):
    p = Pipeline(spark, data_dir)
    out = L.label_global_extremes(p.labelled, L.global_thresholds(p.panel))
    return out.select("station_id", "date", *[f"global_{v}_threshold" for v in L.EXTREME_VARIABLES],
                      *[f"extreme_{v}_global" for v in L.EXTREME_VARIABLES])


def extreme_days_per_year(spark, data_dir):
    """Extreme-heat days per station and year against the station's own calendar-day p95."""
    lab = Pipeline(spark, data_dir).labelled
    return lab.groupBy("station_id", "year").agg(
        F.count_if(F.col("extreme_tmax")).alias("hot_days"), F.count("extreme_tmax").alias("labelled_days"))


def label_national_panel(spark, data_dir):
    """The curated national panel, labelled against thresholds of its own rows and written."""
    p = Pipeline(spark, data_dir)
    panel = p.pin("national", output_dir(spark, "national_panel"))
    return FS.write_partitioned(L.label_extremes(panel, L.daily_thresholds(panel)),
                                output_dir(spark, "labelled_national"), "year")


def label_regional_panel(spark, data_dir):
    """The fused regional panel, labelled against thresholds of its own rows and written."""
    p = _written(spark, data_dir, "scoped", "region_grid")
    panel = p.pin("regional", output_dir(spark, "regional_panel"))
    return FS.write_partitioned(L.label_extremes(panel, L.daily_thresholds(panel)),
                                output_dir(spark, "labelled_regional"), "year")


def temperature_waves(spark, data_dir):
    """Heat and cold waves across the network; the panel's temperatures are written first, since three steps read them."""
    p = Pipeline(spark, data_dir)
    path = output_dir(spark, "temperatures")
    p.panel.select("station_id", "date", "year", "month", "tmax", "tmin").write.parquet(path)
    return CM.temperature_waves(spark.read.parquet(path))


# Quality ------------------------------------------------------------------

def station_completeness(spark, data_dir):
    return Pipeline(spark, data_dir).completeness


def nulls_by_station(spark, data_dir):
    return Q.nulls_by_station(Pipeline(spark, data_dir).panel)


def null_profile(spark, data_dir):
    p = _written(spark, data_dir, "panel", "region_grid")
    return Q.null_profile({"national": p.panel, "regional": p.regional})


def sensor_absence(spark, data_dir):
    return Q.sensor_absence(Q.nulls_by_station(Pipeline(spark, data_dir).panel))


def nulls_over_time(spark, data_dir):
    return Q.nulls_over_time(Pipeline(spark, data_dir).panel, "tmax", "year")


def nulls_by_cohort(spark, data_dir):
    p = Pipeline(spark, data_dir)
    return Q.nulls_by_cohort(p.panel, p.completeness, "tmax")


def record_distribution(spark, data_dir):
    p = _written(spark, data_dir, "panel", "region_grid")
    return Q.record_distribution({"national": p.national, "regional": p.regional}, "province")


def station_lifespans(spark, data_dir):
    return Q.station_lifespans(Pipeline(spark, data_dir).panel)


def station_outages(spark, data_dir):
    return S.station_outages(Pipeline(spark, data_dir).panel)


def dataset_summary(spark, data_dir):
    return Q.dataset_summary(Pipeline(spark, data_dir).panel)


def imputation_load(spark, data_dir):
    p = _written(spark, data_dir, "scoped")
    return RP.imputation_load(p.region_spine, p.region_observed)


# Curation -----------------------------------------------------------------

def sea_level_pressure(spark, data_dir):
    out = C.add_sea_level_pressure(Pipeline(spark, data_dir).panel)
    return _key(out, "pressure_mean", "mslp_mean", "mslp_max", "mslp_min")


def convert_units(spark, data_dir):
    out = C.to_grid_units(C.add_sea_level_pressure(Pipeline(spark, data_dir).panel))
    return _key(out, "tmean", "tmax", "tmin", "precip", "pressure_mean", "mslp_mean", "mslp_max", "mslp_min")


def select_stations(spark, data_dir):
    """The kept stations with their null shares; their panel rows are written beside them."""
    p = Pipeline(spark, data_dir)
    kept, rows = C.select_stations(p.panel, p.completeness)
    FS.write_partitioned(rows, output_dir(spark, "selected_station_rows"), "year")
    return kept


def scope_region(spark, data_dir):
    return Pipeline(spark, data_dir).scoped


def build_national_panel(spark, data_dir):
    p = Pipeline(spark, data_dir)
    return FS.write_partitioned(p.national, output_dir(spark, "national_panel"), "year")


def sample_stations(spark, data_dir):
    return R.sample_stations(Pipeline(spark, data_dir).panel, n=4, seed=42)


def station_slice(spark, data_dir):
    panel = Pipeline(spark, data_dir).panel
    first = panel.agg(F.min("station_id").alias("s")).first()["s"]
    return R.station_slice(panel, first, ["tmax", "tmin", "precip"])


# Grid ---------------------------------------------------------------------

def combine_grid_shards(spark, data_dir):
    p = Pipeline(spark, data_dir)
    return FS.write_partitioned(p.grid, output_dir(spark, "grid"), "variable")


def grid_measures(spark, data_dir):
    return G.grid_measures(Pipeline(spark, data_dir).grid)


def calendar_spine(spark, data_dir):
    return Pipeline(spark, data_dir).all_spine


def missing_days(spark, data_dir):
    p = Pipeline(spark, data_dir)
    gaps = G.missing_days(p.all_spine, p.panel)
    return gaps.join(p.stations.select("station_id", "lat", "lon", "name", "province"), "station_id", "left")


def nearest_grid_lookup(spark, data_dir):
    p = Pipeline(spark, data_dir)
    return G.nearest_grid_lookup(p.all_spine, p.stations, p.grid)


def grid_at_stations(spark, data_dir):
    p = Pipeline(spark, data_dir)
    first, last = p.grid_days()
    spine = p.all_spine.filter(F.col("date").between(first, last))
    at = G.grid_at_stations(spine, p.stations, p.grid)
    return at.join(p.stations.select("station_id", "name", "province"), "station_id", "left").select(
        "station_id", "date", "name", "province", *G.GRID_MEASURES)


def fill_missing_values(spark, data_dir):
    p = _written(spark, data_dir, "scoped")
    out = G.fill_missing_values(p.region_observed, p.region_grid)
    return _key(out, *G.FILLED_MEASURES, "n_filled")


def fill_missing_days(spark, data_dir):
    p = _written(spark, data_dir, "scoped")
    rows = G.fill_missing_days(p.region_missing, p.region_grid, p.region_attrs)
    return rows.select("station_id", "date", "name", "province", *G.GRID_MEASURES, "altitude", "lat", "lon",
                       "year", "month", "day", "doy", "source")


def build_regional_panel(spark, data_dir):
    """Fused regional panel; the grid-only series and the missing-day list are written beside it."""
    p = _written(spark, data_dir, "scoped", "region_grid")
    p.region_missing.join(p.region_attrs, "station_id", "left").write.parquet(output_dir(spark, "region_missing_days"))
    return FS.write_partitioned(p.regional, output_dir(spark, "regional_panel"), "year")


def source_errors(spark, data_dir):
    return G.source_errors(_written(spark, data_dir, "scoped").source_pairs)


def grid_bias_by_month(spark, data_dir):
    return G.grid_bias_by_month(source_errors(spark, data_dir))


def source_tail_quantiles(spark, data_dir):
    return D.source_tail_quantiles(_written(spark, data_dir, "scoped").source_pairs)


def ecdf(spark, data_dir):
    return D.ecdf(_written(spark, data_dir, "scoped").source_pairs)


def threshold_shift(spark, data_dir):
    p = _written(spark, data_dir, "scoped", "region_grid")
    return RP.threshold_shift(p.regional, p.region_observed)


# Climate ------------------------------------------------------------------

def climate_class(spark, data_dir):
    return Pipeline(spark, data_dir).climate


def attach_climate(spark, data_dir):
    p = Pipeline(spark, data_dir)
    out = SP.attach_climate(p.labelled, p.climate, p.table("climate_legend"))
    return _key(out, "climate_class", "climate_main", "description")


def network_extent(spark, data_dir):
    return SP.network_extent(Pipeline(spark, data_dir).panel)


# Distributions ------------------------------------------------------------

def describe_columns(spark, data_dir):
    lab = Pipeline(spark, data_dir).labelled
    return D.describe_columns(lab, numeric=["tmax", "tmin", "precip", "wind", "gust"] +
                              [f"{v}_threshold" for v in L.EXTREME_VARIABLES],
                              flags=[f"extreme_{v}" for v in L.EXTREME_VARIABLES])


def box_stats(spark, data_dir):
    """Box-plot statistics; the outlier rows are written as a stage table."""
    stats, outliers = D.box_stats(Pipeline(spark, data_dir).panel)
    outliers.write.parquet(output_dir(spark, "outliers"))
    return stats


def histogram(spark, data_dir):
    return D.histogram(Pipeline(spark, data_dir).panel)


def kernel_density(spark, data_dir):
    return D.kernel_density(Pipeline(spark, data_dir).panel)


def correlation(spark, data_dir):
    return D.correlation(Pipeline(spark, data_dir).panel)


def threshold_band(spark, data_dir):
    return D.threshold_band(Pipeline(spark, data_dir).thresholds, "tmax")


def zero_threshold_months(spark, data_dir):
    return D.zero_threshold_months(Pipeline(spark, data_dir).labelled)


def threshold_calendar(spark, data_dir):
    return D.threshold_calendar(Pipeline(spark, data_dir).thresholds)


# Climatology --------------------------------------------------------------

def climatology(spark, data_dir):
    return CM.climatology(Pipeline(spark, data_dir).labelled, "tmax")


def seasonal_amplitude(spark, data_dir):
    return CM.seasonal_amplitude(CM.climatology(Pipeline(spark, data_dir).labelled, "tmax", group_col="province"))


def annual_trend(spark, data_dir):
    return CM.annual_trend(Pipeline(spark, data_dir).labelled, "tmax")


def lowess_trend(spark, data_dir):
    trend = CM.annual_trend(Pipeline(spark, data_dir).labelled, "tmax", group_col="province")
    return CM.lowess_trend(trend, x="year", y="annual_mean")


def extreme_persistence(spark, data_dir):
    return CM.extreme_persistence(Pipeline(spark, data_dir).labelled)


def target_prevalence(spark, data_dir):
    lab = Pipeline(spark, data_dir).labelled
    return CM.target_prevalence(lab.select("station_id", "date", *[
        c.alias(n) for n, c in S.strict_target_columns().items()]))


def series_vs_threshold(spark, data_dir):
    return CM.series_vs_threshold(Pipeline(spark, data_dir).labelled, "tmax")


def exceedance_rate(spark, data_dir):
    return CM.exceedance_rate(Pipeline(spark, data_dir).labelled, "tmax")


def _regular_tmax(pipe: Pipeline) -> DataFrame:
    return S.regularize_daily(pipe.labelled, "tmax").withColumn("grp", F.lit("global"))


def autocorrelation(spark, data_dir):
    return CM.autocorrelation(_regular_tmax(Pipeline(spark, data_dir)))


def partial_autocorrelation(spark, data_dir):
    return CM.partial_autocorrelation(_regular_tmax(Pipeline(spark, data_dir)))


# Window features ----------------------------------------------------------

def temporal_split(spark, data_dir):
    """The panel with its split column is written; the summary per split is read from it."""
    split_panel = FS.write_partitioned(S.temporal_split(Pipeline(spark, data_dir).panel),
                                       output_dir(spark, "split_panel"), "split")
    return S.split_summary(split_panel)


def fill_flags(spark, data_dir):
    """Today's flags; the flags are written first, since their null counts, a stage table, are read from them too."""
    path = output_dir(spark, "extreme_flags")
    _key(Pipeline(spark, data_dir).labelled, *[f"extreme_{v}" for v in S.TARGET_VARIABLES]).write.parquet(path)
    lab = spark.read.parquet(path)
    S.null_flag_counts(lab).write.parquet(output_dir(spark, "null_flag_counts"))
    return _key(S.fill_flags(lab), *[f"{v}_ex_today" for v in S.TARGET_VARIABLES])


def horizon_targets(spark, data_dir):
    lab = S.fill_flags(Pipeline(spark, data_dir).labelled)
    return lab.select("station_id", "date", *[c.alias(n) for n, c in S.horizon_target_columns().items()])


def strict_targets(spark, data_dir):
    lab = Pipeline(spark, data_dir).labelled
    return lab.select("station_id", "date", *[c.alias(n) for n, c in S.strict_target_columns().items()])


def lag_features(spark, data_dir):
    lab = C.add_sea_level_pressure(Pipeline(spark, data_dir).labelled)
    return lab.select("station_id", "date", *[c.alias(n) for n, c in S.lag_columns().items()])


def diff_features(spark, data_dir):
    lab = C.add_sea_level_pressure(Pipeline(spark, data_dir).labelled)
    return lab.select("station_id", "date", *[c.alias(n) for n, c in S.diff_columns().items()])


def rolling_features(spark, data_dir):
    lab = Pipeline(spark, data_dir).labelled
    return lab.select("station_id", "date", *[c.alias(n) for n, c in S.rolling_columns().items()])


def ewma_features(spark, data_dir):
    lab = Pipeline(spark, data_dir).labelled.select("station_id", "date", *S.EWMA_COLUMNS)
    return S.add_ewma(lab).drop(*S.EWMA_COLUMNS)


def extreme_history(spark, data_dir):
    lab = S.with_row_number(S.fill_flags(Pipeline(spark, data_dir).labelled))
    return lab.select("station_id", "date", *[c.alias(n) for n, c in S.history_columns().items()])


def days_since_rain(spark, data_dir):
    lab = S.with_row_number(Pipeline(spark, data_dir).labelled)
    return lab.select("station_id", "date", S.days_since_rain_column().alias("days_since_prec"))


def threshold_distance(spark, data_dir):
    lab = Pipeline(spark, data_dir).labelled
    return lab.select("station_id", "date", *[c.alias(n) for n, c in S.distance_columns().items()])


def cyclical_time(spark, data_dir):
    panel = Pipeline(spark, data_dir).panel
    return panel.select("station_id", "date", "year", *[c.alias(n) for n, c in S.cyclical_columns().items()])


def extreme_episodes(spark, data_dir):
    return S.extreme_episodes(Pipeline(spark, data_dir).labelled)


def regularize_daily(spark, data_dir):
    return S.regularize_daily(Pipeline(spark, data_dir).labelled, "tmax")


def seasonal_anomalies(spark, data_dir):
    return S.seasonal_anomalies(S.regularize_daily(Pipeline(spark, data_dir).labelled, "tmax"))


def build_feature_table(spark, data_dir):
    return Pipeline(spark, data_dir).features.drop(*S.split_ahead_columns())


def feature_view(spark, data_dir):
    return FT.feature_kinds(Pipeline(spark, data_dir).weather_features, FT.view_registry(spark))


def feature_store(spark, data_dir):
    p = Pipeline(spark, data_dir)
    return FS.feature_store(p.feature_plan, FT.view_registry(spark), output_dir(spark, "feature_store"))


def purge_split_edges(spark, data_dir):
    return S.purge_split_edges(Pipeline(spark, data_dir).weather_features, 1).select("station_id", "date", "split")


def experiment_frame(spark, data_dir):
    return FT.experiment_frame(Pipeline(spark, data_dir).weather_features, "tmax", 3, "minimal").select(
        "station_id", "date", "split", F.col("label").cast("tinyint").alias("label"))


# Ranking and order --------------------------------------------------------

def station_percentiles(spark, data_dir):
    p = Pipeline(spark, data_dir)
    return R.station_percentiles(p.completeness.filter(F.col("n_days") > 0), "missing_share")


def station_null_ranks(spark, data_dir):
    nulls = Q.nulls_by_station(Pipeline(spark, data_dir).panel)
    return R.station_null_ranks(nulls, ["share_tmax", "share_tmin", "share_precip", "share_wind", "share_gust"])


def ordered_panel(spark, data_dir):
    return R.ordered_panel(Pipeline(spark, data_dir).panel, "station_first").select("station_id", "date", "tmax")


def record_rows(spark, data_dir):
    return R.record_rows(Pipeline(spark, data_dir).labelled, "tmax")


# Scoring of the baseline --------------------------------------------------

def persistence_baseline(spark, data_dir):
    return RP.persistence_baseline(Pipeline(spark, data_dir).flags_and_targets)


def _baseline_scores(spark, data_dir):
    return persistence_baseline(spark, data_dir).filter(F.col("score").isNotNull())


def ranking_metrics(spark, data_dir):
    return M.ranking_metrics(_baseline_scores(spark, data_dir))


def pr_curve(spark, data_dir):
    return M.pr_curve(_baseline_scores(spark, data_dir))


def tune_cutoff(spark, data_dir):
    return M.tune_cutoff(_baseline_scores(spark, data_dir))


def confusion_metrics(spark, data_dir):
    scored = _baseline_scores(spark, data_dir)
    cut = M.tune_cutoff(scored.filter(F.col("split") == "val")).select("variable", "horizon", "cutoff")
    return M.confusion_metrics(scored, cut)


# Preprocessing -------------------------------------------------------------

def seasonal_scaler(spark, data_dir):
    return RP.seasonal_scaler(Pipeline(spark, data_dir).feature_columns("year", *PP.SEASONAL_MEASURES))


def grouped_minmax(spark, data_dir):
    return RP.grouped_minmax(Pipeline(spark, data_dir).feature_columns(*WEATHER_COLUMNS))


def static_minmax(spark, data_dir):
    return RP.static_minmax(Pipeline(spark, data_dir).feature_columns(*PP.STATIC_COLUMNS))


def median_impute(spark, data_dir):
    return RP.median_impute(Pipeline(spark, data_dir).feature_columns(*WEATHER_COLUMNS))


def one_hot(spark, data_dir):
    return RP.one_hot(Pipeline(spark, data_dir).feature_columns(*PP.CATEGORY_COLUMNS))


def preprocess(spark, data_dir):
    return RP.preprocessed_rows(Pipeline(spark, data_dir).features)


# Models and experiments ------------------------------------------------------

def naive_bayes(spark, data_dir):
    return RP.model_scores(Pipeline(spark, data_dir).features, "NaiveBayes", {"var_smoothing": 1e-9})


def logistic_regression(spark, data_dir):
    return RP.model_scores(Pipeline(spark, data_dir).features, "LogReg", {"C": 0.01, "max_iter": 4000})


def decision_tree(spark, data_dir):
    """Scores of the best of ten drawn trees."""
    return SE.searched_scores(_minimal_view(spark, data_dir), "DecisionTree", *RP.REPORT_EXPERIMENT, "minimal")


def boosted_trees(spark, data_dir):
    """Scores of the best of ten drawn settings of boosting, each of 800 rounds."""
    return SE.searched_scores(_minimal_view(spark, data_dir), "LGBM", *RP.REPORT_EXPERIMENT, "minimal")


def random_search(spark, data_dir):
    return SE.random_search(_minimal_view(spark, data_dir), *RP.REPORT_EXPERIMENT, view="minimal")


def _minimal_view(spark, data_dir) -> DataFrame:
    return Pipeline(spark, data_dir).feature_columns(*FT.MINIMAL, *FT.TARGETS)


def run_experiment(spark, data_dir):
    """Every split's metrics of logistic regression, searched, tuned and fitted again."""
    return SE.experiment(Pipeline(spark, data_dir).features, "LogReg", *RP.REPORT_EXPERIMENT)


def top_coefficients(spark, data_dir):
    return SE.top_coefficients(Pipeline(spark, data_dir).features, *RP.REPORT_EXPERIMENT)


def model_store(spark, data_dir):
    """Test rows scored by a forecaster that was saved and loaded again."""
    variable, horizon = RP.REPORT_EXPERIMENT
    features, path = Pipeline(spark, data_dir).features, output_dir(spark, "forecaster")
    SE.Forecasters.train(features, horizon, "LogReg", [variable]).save(spark, path)
    test = FT.experiment_frame(features, variable, horizon, "curated").where("split = 'test'")
    return SE.Forecasters.load(spark, path).forecast(test).select("station_id", "date", "score", "predicted")


def forecast_extremes(spark, data_dir):
    """Trains and saves forecasters, then forecasts from every station's last day with the saved ones."""
    features, path = Pipeline(spark, data_dir).features, output_dir(spark, "forecasters")
    SE.save_forecasters(features, path)
    return SE.forecast_extremes(features, path)


# Loading ---------------------------------------------------------------------

def incremental_append(spark, data_dir):
    from stormcast.sources.incremental import incremental_append as append
    p = Pipeline(spark, data_dir)
    store = output_dir(spark, "incremental_panel")
    return append(spark, p.records, p.stations, store)


def compact_delivery_log(spark, data_dir):
    """The log of landed deliveries as a catalog table, replaced by its compacted copy."""
    folder = output_dir(spark, "delivery_log")
    table = "delivery_log_" + folder.rsplit("/", 1)[-1]
    spark.catalog.createTable(table, table_path(data_dir, "daily_records"), "parquet", RAW_RECORD_SCHEMA)
    return compact_log(spark, table, folder)


def stream_ingest_records(spark, data_dir):
    from stormcast.streaming.ingest import ingest_stream
    p = Pipeline(spark, data_dir)
    return ingest_stream(spark, f"{data_dir.rstrip('/')}/daily_records.parquet", p.stations,
                         output_dir(spark, "stream_panel"), output_dir(spark, "stream_checkpoint"))
