"""DuckDB SQL stating what the core jobs return, over the landed tables as views.

These statements are a second, independent formulation used to test the Spark
jobs: views named ``daily_records``, ``station_inventory`` and so on hold the
landed tables. Each constant is named for what it computes.
"""

from __future__ import annotations


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _decimal(c: str) -> str:
    s = f"replace({_trim(c)}, ',', '.')"
    return rf"(CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST({s} AS DOUBLE) END)"


def _clock(c: str) -> str:
    t = _trim(c)
    hh = f"TRY_CAST(regexp_extract({t}, '^([0-9]{{1,2}}):([0-9]{{2}})$', 1) AS INTEGER)"
    mm = f"TRY_CAST(regexp_extract({t}, '^([0-9]{{1,2}}):([0-9]{{2}})$', 2) AS INTEGER)"
    return f"(CASE WHEN regexp_matches({t}, '^([0-9]{{1,2}}):([0-9]{{2}})$') AND {hh} <= 23 AND {mm} <= 59 THEN {hh} * 60 + {mm} END)"


def _hour(c: str) -> str:
    t = _trim(c)
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}$') AND TRY_CAST({t} AS INTEGER) <= 24 THEN TRY_CAST({t} AS INTEGER) * 60 END)"


def _several(c: str) -> str:
    return f"CAST(coalesce(lower({_trim(c)}) = 'varias', false) AS TINYINT)"


def _dms(c: str) -> str:
    pat = "'^([0-9]+)([0-9]{2})([0-9]{2})([A-Za-z])$'"
    d, m, s = (f"CAST(regexp_extract({c}, {pat}, {i}) AS DOUBLE)" for i in (1, 2, 3))
    h = f"regexp_extract({c}, {pat}, 4)"
    v = f"({d} + {m} / 60.0 + {s} / 3600.0)"
    return f"(CASE WHEN regexp_matches({c}, {pat}) THEN CASE WHEN {h} IN ('N', 'E') THEN {v} ELSE -{v} END END)"


def _province(c: str) -> str:
    return (f"(CASE WHEN {c} = 'ILLES BALEARS' THEN 'BALEARES' WHEN {c} = 'STA. CRUZ DE TENERIFE' "
            f"THEN 'SANTA CRUZ DE TENERIFE' ELSE {c} END)")


_PREC = _trim("r.prec")
_DIR = _decimal("r.dir")

# The 40-column clean panel: latest delivery per key, parsed, with inventory coordinates.
CLEAN_PANEL_SQL = f"""
WITH r AS (
  SELECT * FROM daily_records
  QUALIFY row_number() OVER (PARTITION BY indicativo, fecha ORDER BY landed_at DESC NULLS LAST,
    "nombre" DESC NULLS LAST, "provincia" DESC NULLS LAST, "altitud" DESC NULLS LAST, "tmed" DESC NULLS LAST, "tmax" DESC NULLS LAST, "tmin" DESC NULLS LAST, "horatmax" DESC NULLS LAST, "horatmin" DESC NULLS LAST, "velmedia" DESC NULLS LAST, "racha" DESC NULLS LAST, "dir" DESC NULLS LAST, "horaracha" DESC NULLS LAST, "hrMedia" DESC NULLS LAST, "hrMax" DESC NULLS LAST, "hrMin" DESC NULLS LAST, "horaHrMax" DESC NULLS LAST, "horaHrMin" DESC NULLS LAST, "prec" DESC NULLS LAST, "sol" DESC NULLS LAST, "presMax" DESC NULLS LAST, "presMin" DESC NULLS LAST, "horaPresMax" DESC NULLS LAST, "horaPresMin" DESC NULLS LAST, "batch_file" DESC NULLS LAST) = 1
), inv AS (
  SELECT indicativo, {_dms('latitud')} AS lat, {_dms('longitud')} AS lon FROM station_inventory
)
SELECT r.indicativo AS station_id, CAST(r.fecha AS DATE) AS date, r.nombre AS name, r.provincia AS province,
  {_decimal('r.tmed')} AS tmean, {_decimal('r.tmax')} AS tmax, {_decimal('r.tmin')} AS tmin,
  {_decimal('r.velmedia')} AS wind, {_decimal('r.racha')} AS gust,
  (CASE WHEN {_DIR} NOT IN (88, 99) THEN {_DIR} END) AS gust_dir,
  {_decimal('r.hrMedia')} AS rh_mean, {_decimal('r.hrMax')} AS rh_max, {_decimal('r.hrMin')} AS rh_min,
  (CASE WHEN lower({_PREC}) = 'ip' THEN 0.0 WHEN lower({_PREC}) = 'acum' THEN NULL ELSE {_decimal('r.prec')} END) AS precip,
  {_decimal('r.sol')} AS sunshine, {_decimal('r.presMax')} AS pressure_max, {_decimal('r.presMin')} AS pressure_min,
  inv.lon, inv.lat,
  {_clock('r.horatmax')} AS tmax_minute, {_clock('r.horatmin')} AS tmin_minute, {_clock('r.horaracha')} AS gust_minute,
  {_clock('r.horaHrMax')} AS rh_max_minute, {_clock('r.horaHrMin')} AS rh_min_minute,
  {_hour('r.horaPresMax')} AS pressure_max_minute, {_hour('r.horaPresMin')} AS pressure_min_minute,
  {_several('r.horatmax')} AS tmax_multiple, {_several('r.horatmin')} AS tmin_multiple,
  CAST(coalesce({_DIR} = 99, false) AS TINYINT) AS gust_dir_multiple,
  {_several('r.horaHrMax')} AS rh_max_multiple, {_several('r.horaHrMin')} AS rh_min_multiple,
  CAST(coalesce(lower({_PREC}) = 'ip', false) AS TINYINT) AS precip_trace,
  CAST(coalesce(lower({_PREC}) = 'acum', false) AS TINYINT) AS precip_accumulated,
  {_several('r.horaPresMax')} AS pressure_max_multiple, {_several('r.horaPresMin')} AS pressure_min_multiple,
  year(CAST(r.fecha AS DATE)) AS year, month(CAST(r.fecha AS DATE)) AS month, day(CAST(r.fecha AS DATE)) AS day,
  dayofyear(CAST(r.fecha AS DATE)) AS doy, TRY_CAST({_trim('r.altitud')} AS INTEGER) AS altitude
FROM r LEFT JOIN inv ON r.indicativo = inv.indicativo
"""


def _over_panel(select: str) -> str:
    return f"WITH p AS ({CLEAN_PANEL_SQL}) {select}"


CLEAN_MEASURES_SQL = _over_panel(
    "SELECT station_id, date, tmean, tmax, tmin, wind, gust, sunshine, pressure_max, pressure_min, "
    "rh_mean, rh_max, rh_min FROM p")
CLEAN_PRECIPITATION_SQL = _over_panel("SELECT station_id, date, precip, precip_trace, precip_accumulated FROM p")
CLEAN_EVENT_TIMES_SQL = _over_panel(
    "SELECT station_id, date, tmax_minute, tmin_minute, gust_minute, rh_max_minute, rh_min_minute, "
    "pressure_max_minute, pressure_min_minute, tmax_multiple, tmin_multiple, rh_max_multiple, rh_min_multiple, "
    "pressure_max_multiple, pressure_min_multiple FROM p")
CLEAN_WIND_DIRECTION_SQL = _over_panel("SELECT station_id, date, gust_dir, gust_dir_multiple FROM p")
CALENDAR_PARTS_SQL = _over_panel("SELECT station_id, date, year, month, day, doy FROM p")
CLEAN_COORDINATES_SQL = (f"SELECT indicativo AS station_id, {_dms('latitud')} AS lat, {_dms('longitud')} AS lon "
                         "FROM station_inventory")
INGEST_STATIONS_SQL = (
    f"SELECT indicativo AS station_id, nombre AS name, {_province('provincia')} AS province, indsinop AS synop_id, "
    f"{_dms('latitud')} AS lat, {_dms('longitud')} AS lon, CAST(altitud AS INTEGER) AS altitude FROM station_inventory")
CANONICAL_PROVINCES_SQL = (
    "WITH pairs AS (SELECT DISTINCT 'records' AS source, indicativo AS station_id, provincia AS province_raw "
    "FROM daily_records UNION ALL SELECT DISTINCT 'inventory', indicativo, provincia FROM station_inventory) "
    f"SELECT source, station_id, province_raw, {_province('province_raw')} AS province FROM pairs")

# Calendar-day thresholds: baseline rows (year <= 2018) pooled over ±2 days.
# Calendar-day thresholds are defined with the labels below.

GLOBAL_THRESHOLDS_SQL = _over_panel("""
SELECT station_id, quantile_cont(tmax, 0.99) AS global_tmax_threshold, quantile_cont(tmin, 0.01) AS global_tmin_threshold,
  quantile_cont(precip, 0.99) AS global_precip_threshold, quantile_cont(wind, 0.99) AS global_wind_threshold,
  quantile_cont(gust, 0.99) AS global_gust_threshold
FROM p WHERE year <= 2018 GROUP BY station_id
""")

LABEL_EXTREMES_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL}),
pooled AS (
  SELECT station_id, month(date + CAST(o AS INTEGER)) AS month, day(date + CAST(o AS INTEGER)) AS day, tmax, tmin, precip, wind, gust
  FROM (SELECT *, unnest(range(-2, 3)) AS o FROM p WHERE year <= 2018)
),
thr AS (
  SELECT station_id, month, day,
    quantile_cont(tmax, 0.95) AS tmax_threshold, quantile_cont(tmin, 0.05) AS tmin_threshold,
    quantile_cont(precip, 0.95) AS precip_threshold, quantile_cont(wind, 0.95) AS wind_threshold,
    quantile_cont(gust, 0.95) AS gust_threshold
  FROM pooled GROUP BY station_id, month, day
)
SELECT p.*, thr.tmax_threshold, thr.tmin_threshold, thr.precip_threshold, thr.wind_threshold, thr.gust_threshold,
  p.tmax > thr.tmax_threshold AS extreme_tmax, p.tmin < thr.tmin_threshold AS extreme_tmin,
  p.precip > thr.precip_threshold AS extreme_precip, p.wind > thr.wind_threshold AS extreme_wind,
  p.gust > thr.gust_threshold AS extreme_gust
FROM p LEFT JOIN thr USING (station_id, month, day)
"""
DAILY_THRESHOLDS_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL}),
pooled AS (
  SELECT station_id, month(date + CAST(o AS INTEGER)) AS month, day(date + CAST(o AS INTEGER)) AS day, tmax, tmin, precip, wind, gust
  FROM (SELECT *, unnest(range(-2, 3)) AS o FROM p WHERE year <= 2018)
)
SELECT station_id, month, day,
  quantile_cont(tmax, 0.95) AS tmax_threshold, quantile_cont(tmin, 0.05) AS tmin_threshold,
  quantile_cont(precip, 0.95) AS precip_threshold, quantile_cont(wind, 0.95) AS wind_threshold,
  quantile_cont(gust, 0.95) AS gust_threshold
FROM pooled GROUP BY station_id, month, day
"""


def _over_labels(select: str) -> str:
    return f"WITH lab AS ({LABEL_EXTREMES_SQL}) {select}"


EXTREME_DAYS_PER_YEAR_SQL = _over_labels(
    "SELECT station_id, year, count(*) FILTER (WHERE extreme_tmax) AS hot_days, count(extreme_tmax) AS labelled_days "
    "FROM lab GROUP BY station_id, year")
ZERO_THRESHOLD_MONTHS_SQL = _over_labels(
    "SELECT month, count(*) AS n_rows FROM lab WHERE year <= 2018 AND precip_threshold = 0 GROUP BY month")
THRESHOLD_DISTANCE_SQL = _over_labels(
    "SELECT station_id, date, tmax - tmax_threshold AS tmax_dist_to_ex, tmin_threshold - tmin AS tmin_dist_to_ex, "
    "precip - precip_threshold AS precip_dist_to_ex, gust - gust_threshold AS gust_dist_to_ex FROM lab")
FILL_FLAGS_SQL = _over_labels(
    "SELECT station_id, date, CAST(coalesce(extreme_tmax, false) AS TINYINT) AS tmax_ex_today, "
    "CAST(coalesce(extreme_tmin, false) AS TINYINT) AS tmin_ex_today, "
    "CAST(coalesce(extreme_precip, false) AS TINYINT) AS precip_ex_today, "
    "CAST(coalesce(extreme_gust, false) AS TINYINT) AS gust_ex_today FROM lab")
HORIZON_TARGETS_SQL = _over_labels(
    "SELECT station_id, date, " + ", ".join(
        f"CAST(coalesce(max(CAST(coalesce(extreme_{v}, false) AS INTEGER)) OVER (PARTITION BY station_id ORDER BY date "
        f"ROWS BETWEEN 1 FOLLOWING AND {n} FOLLOWING), 0) AS TINYINT) AS target_{v}_{n}"
        for v in ("tmax", "tmin", "precip", "gust") for n in (1, 3, 7)) + " FROM lab")
LAG_FEATURES_SQL = _over_labels(
    "SELECT station_id, date, " + ", ".join(
        f"lag({c}, {n}) OVER (PARTITION BY station_id ORDER BY date) AS {c}_lag_{n}"
        for c in ("tmax", "tmin", "precip", "gust") for n in (1, 3)) + " FROM lab")
STATION_LIFESPANS_SQL = _over_panel(
    "SELECT edge, year, count(*) AS n_stations FROM (SELECT station_id, min(year) AS first, max(year) AS last FROM p "
    "GROUP BY station_id) UNPIVOT (year FOR edge IN (first, last)) GROUP BY edge, year")
NULLS_OVER_TIME_SQL = _over_panel(
    "SELECT year AS period, 100.0 * avg(CASE WHEN tmax IS NULL THEN 1.0 ELSE 0.0 END) AS null_pct, count(*) AS n_rows "
    "FROM p GROUP BY year")
CORRELATION_SQL = _over_panel(
    "SELECT CASE WHEN count(*) >= 2 AND var_samp(gust) > 0 AND var_samp(wind) > 0 THEN corr(gust, wind) END AS r, "
    "count(*) AS n_pairs FROM p WHERE gust IS NOT NULL AND wind IS NOT NULL")
TEMPORAL_SPLIT_SQL = _over_panel(
    "SELECT CASE WHEN year <= 2018 THEN 'train' WHEN year <= 2021 THEN 'val' ELSE 'test' END AS split, "
    "count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year, count(DISTINCT station_id) AS n_stations "
    "FROM p GROUP BY 1")
CYCLICAL_TIME_SQL = _over_panel(
    "SELECT station_id, date, year, sin(2 * pi() * doy / 365.25) AS sin_doy, cos(2 * pi() * doy / 365.25) AS cos_doy "
    "FROM p")
STATION_COMPLETENESS_SQL = _over_panel(
    f"""SELECT s.indicativo AS station_id, s.nombre AS name, {_province('s.provincia')} AS province,
  {_dms('s.latitud')} AS lat, {_dms('s.longitud')} AS lon, CAST(s.altitud AS INTEGER) AS altitude,
  c.first_day, c.last_day, c.n_days, c.expected_days, c.expected_days - c.n_days AS missing_days,
  (c.expected_days - c.n_days) / c.expected_days AS missing_share, c.nan_tmax, c.nan_precip
FROM station_inventory s LEFT JOIN (
  SELECT station_id, min(date) AS first_day, max(date) AS last_day, count(*) AS n_days,
    datediff('day', min(date), max(date)) + 1 AS expected_days,
    count(*) FILTER (WHERE tmax IS NULL) AS nan_tmax, count(*) FILTER (WHERE precip IS NULL) AS nan_precip
  FROM p GROUP BY station_id) c ON s.indicativo = c.station_id""")

# Sea-level pressure: mean station pressure, then each pressure reduced with the station's
# altitude, mean temperature and vapour pressure (zero when humidity is missing).
SEA_LEVEL_PRESSURE_SQL = _over_panel("""
SELECT station_id, date, pm AS pressure_mean,
  pm * exp((9.80665 / 287.05) * altitude / (tmean + 273.15 + 0.0065 * altitude / 2 + 0.12 * e)) AS mslp_mean,
  pressure_max * exp((9.80665 / 287.05) * altitude / (tmean + 273.15 + 0.0065 * altitude / 2 + 0.12 * e)) AS mslp_max,
  pressure_min * exp((9.80665 / 287.05) * altitude / (tmean + 273.15 + 0.0065 * altitude / 2 + 0.12 * e)) AS mslp_min
FROM (SELECT *, (pressure_max + pressure_min) / 2 AS pm,
        coalesce(6.1094 * exp(17.625 * tmean / (tmean + 243.04)) * rh_mean / 100, 0) AS e FROM p)
""")
# Forecast targets that need every one of the next N flags to be known.
STRICT_TARGETS_SQL = _over_labels(
    "SELECT station_id, date, " + ", ".join(
        f"CASE WHEN count(extreme_{v}) OVER (PARTITION BY station_id ORDER BY date "
        f"ROWS BETWEEN 1 FOLLOWING AND {n} FOLLOWING) = {n} THEN CAST(max(CAST(extreme_{v} AS INTEGER)) OVER "
        f"(PARTITION BY station_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND {n} FOLLOWING) AS TINYINT) END "
        f"AS target_{v}_{n}"
        for v in ("tmax", "tmin", "precip", "gust") for n in (1, 3, 7)) + " FROM lab")
# Rows since precipitation was last non-zero or missing.
DAYS_SINCE_RAIN_SQL = _over_panel("""
SELECT station_id, date, CAST(rn - max(CASE WHEN precip IS NULL OR precip <> 0 THEN rn END)
  OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
  AS days_since_prec
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date) AS rn FROM p)
""")
# Northern-, southern-, eastern- and westernmost stations with data and the bounding box.
NETWORK_EXTENT_SQL = _over_panel("""
, s AS (SELECT DISTINCT station_id, lat, lon FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL),
edges AS (
  SELECT 'north' AS edge, arg_min(station_id, (-lat, station_id)) AS station_id FROM s
  UNION ALL SELECT 'south', arg_min(station_id, (lat, station_id)) FROM s
  UNION ALL SELECT 'east', arg_min(station_id, (-lon, station_id)) FROM s
  UNION ALL SELECT 'west', arg_min(station_id, (lon, station_id)) FROM s)
SELECT edges.edge, s.station_id, s.lat, s.lon,
  (SELECT min(lat) FROM s) AS min_lat, (SELECT max(lat) FROM s) AS max_lat,
  (SELECT min(lon) FROM s) AS min_lon, (SELECT max(lon) FROM s) AS max_lon,
  ((SELECT min(lat) FROM s) + (SELECT max(lat) FROM s)) / 2 AS mid_lat,
  ((SELECT min(lon) FROM s) + (SELECT max(lon) FROM s)) / 2 AS mid_lon
FROM edges JOIN s USING (station_id)
""")
# Every labelled row tied for the highest maximum temperature.
RECORD_ROWS_SQL = _over_labels(
    "SELECT station_id, date, tmax AS value FROM lab WHERE tmax = (SELECT max(tmax) FROM lab)")

# Summary statistics of the labelled columns: moments and quartiles of numbers,
# count, distinct values and most frequent value (ties: false first) of flags.
DESCRIBE_COLUMNS_SQL = _over_labels("""
, num AS (UNPIVOT (SELECT CAST(tmax AS DOUBLE) AS tmax, CAST(tmin AS DOUBLE) AS tmin, CAST(precip AS DOUBLE) AS precip, CAST(wind AS DOUBLE) AS wind, CAST(gust AS DOUBLE) AS gust, CAST(tmax_threshold AS DOUBLE) AS tmax_threshold, CAST(tmin_threshold AS DOUBLE) AS tmin_threshold, CAST(precip_threshold AS DOUBLE) AS precip_threshold, CAST(wind_threshold AS DOUBLE) AS wind_threshold, CAST(gust_threshold AS DOUBLE) AS gust_threshold FROM lab)
  ON tmax, tmin, precip, wind, gust, tmax_threshold, tmin_threshold, precip_threshold, wind_threshold, gust_threshold INTO NAME "column" VALUE value),
fl AS (UNPIVOT (SELECT extreme_tmax, extreme_tmin, extreme_precip, extreme_wind, extreme_gust FROM lab) ON extreme_tmax, extreme_tmin, extreme_precip, extreme_wind, extreme_gust INTO NAME "column" VALUE value),
fc AS (SELECT "column", value, count(*) AS c FROM fl GROUP BY ALL)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max, NULL::BIGINT AS n_distinct, NULL::VARCHAR AS top, NULL::BIGINT AS freq
FROM num GROUP BY "column"
UNION ALL
SELECT "column", sum(c)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*),
  CAST(arg_max(value, (c, NOT value)) AS VARCHAR), max(c)
FROM fc GROUP BY "column"
""")
# Box-plot statistics of five panel measures: quartiles, whiskers within 1.5 IQR, outlier count.
BOX_STATS_SQL = _over_panel("""
, v AS (UNPIVOT (SELECT tmax, tmin, precip, wind, gust FROM p) ON tmax, tmin, precip, wind, gust
  INTO NAME "column" VALUE value),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3 FROM v GROUP BY "column"),
w AS (SELECT q."column", q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
  FROM q JOIN v USING ("column") GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM v WHERE v."column" = w."column"
  AND (v.value < w.whisker_lo OR v.value > w.whisker_hi)) AS n_outliers FROM w
""")

# Trailing means and maxima over 3, 7 and 14 rows, and precipitation sums, when every row is known.
ROLLING_FEATURES_SQL = _over_labels(
    "SELECT station_id, date, " + ",\n".join(['CASE WHEN count(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS tmax_roll_3_mean', 'CASE WHEN count(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN max(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS tmax_roll_3_max', 'CASE WHEN count(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS tmin_roll_3_mean', 'CASE WHEN count(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN max(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS tmin_roll_3_max', 'CASE WHEN count(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS precip_roll_3_mean', 'CASE WHEN count(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN max(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS precip_roll_3_max', 'CASE WHEN count(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS gust_roll_3_mean', 'CASE WHEN count(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN max(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS gust_roll_3_max', 'CASE WHEN count(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN sum(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS precip_roll_3_sum', 'CASE WHEN count(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS tmax_roll_7_mean', 'CASE WHEN count(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN max(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS tmax_roll_7_max', 'CASE WHEN count(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS tmin_roll_7_mean', 'CASE WHEN count(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN max(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS tmin_roll_7_max', 'CASE WHEN count(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS precip_roll_7_mean', 'CASE WHEN count(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN max(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS precip_roll_7_max', 'CASE WHEN count(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS gust_roll_7_mean', 'CASE WHEN count(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN max(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS gust_roll_7_max', 'CASE WHEN count(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN sum(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS precip_roll_7_sum', 'CASE WHEN count(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS tmax_roll_14_mean', 'CASE WHEN count(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN max(tmax) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS tmax_roll_14_max', 'CASE WHEN count(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS tmin_roll_14_mean', 'CASE WHEN count(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN max(tmin) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS tmin_roll_14_max', 'CASE WHEN count(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS precip_roll_14_mean', 'CASE WHEN count(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN max(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS precip_roll_14_max', 'CASE WHEN count(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS gust_roll_14_mean', 'CASE WHEN count(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN max(gust) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS gust_roll_14_max', 'CASE WHEN count(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN sum(precip) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS precip_roll_14_sum']) + " FROM lab")
# Rows since the last extreme of each target variable, and yesterday's flag.
EXTREME_HISTORY_SQL = _over_labels(
    "SELECT station_id, date, " + ",\n".join(['CAST(rn - max(CASE WHEN CAST(coalesce(extreme_tmax, false) AS INTEGER) = 1 THEN rn END) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS days_since_tmax_ex', 'CAST(lag(CAST(coalesce(extreme_tmax, false) AS INTEGER), 1) OVER (PARTITION BY station_id ORDER BY date) AS TINYINT) AS extreme_tmax_lag_1', 'CAST(rn - max(CASE WHEN CAST(coalesce(extreme_tmin, false) AS INTEGER) = 1 THEN rn END) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS days_since_tmin_ex', 'CAST(lag(CAST(coalesce(extreme_tmin, false) AS INTEGER), 1) OVER (PARTITION BY station_id ORDER BY date) AS TINYINT) AS extreme_tmin_lag_1', 'CAST(rn - max(CASE WHEN CAST(coalesce(extreme_precip, false) AS INTEGER) = 1 THEN rn END) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS days_since_precip_ex', 'CAST(lag(CAST(coalesce(extreme_precip, false) AS INTEGER), 1) OVER (PARTITION BY station_id ORDER BY date) AS TINYINT) AS extreme_precip_lag_1', 'CAST(rn - max(CASE WHEN CAST(coalesce(extreme_gust, false) AS INTEGER) = 1 THEN rn END) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS days_since_gust_ex', 'CAST(lag(CAST(coalesce(extreme_gust, false) AS INTEGER), 1) OVER (PARTITION BY station_id ORDER BY date) AS TINYINT) AS extreme_gust_lag_1']) +
    " FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date) AS rn FROM lab)")
# Share of train rows beyond their own threshold (nulls count as not beyond), one global group.
EXCEEDANCE_RATE_SQL = _over_labels(
    "SELECT 'global' AS grp, avg(CASE WHEN tmax > tmax_threshold THEN 1.0 ELSE 0.0 END) AS rate, "
    "count(*) AS n_rows FROM lab WHERE year <= 2018")
# Calendar-day percentile band of the maximum-temperature threshold across stations.
THRESHOLD_BAND_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL}),
pooled AS (
  SELECT station_id, month(date + CAST(o AS INTEGER)) AS month, day(date + CAST(o AS INTEGER)) AS day, tmax
  FROM (SELECT *, unnest(range(-2, 3)) AS o FROM p WHERE year <= 2018)),
thr AS (SELECT station_id, month, day, quantile_cont(tmax, 0.95) AS t FROM pooled GROUP BY ALL)
SELECT month, day, quantile_cont(t, 0.05) AS p05, quantile_cont(t, 0.5) AS p50, quantile_cont(t, 0.95) AS p95,
  count(t) AS n_stations FROM thr GROUP BY month, day HAVING count(t) > 0
"""

# Station calendar-day percentiles of maximum temperature averaged over stations, one global group.
CLIMATOLOGY_SQL = _over_labels("""
, s AS (SELECT station_id, doy, quantile_cont(tmax, 0.05) AS p05, quantile_cont(tmax, 0.5) AS p50,
  quantile_cont(tmax, 0.95) AS p95 FROM lab GROUP BY station_id, doy)
SELECT 'global' AS grp, doy, avg(p05) AS p05, avg(p50) AS p50, avg(p95) AS p95, count(p50) AS n_stations,
  1 AS grp_rank FROM s GROUP BY doy
""")
# Persistence of extremes per variable: chance of an extreme next row, given one today, and episode length.
EXTREME_PERSISTENCE_SQL = _over_labels("""
, f AS (SELECT 'tmax' AS variable, coalesce(extreme_tmax, false) AS today,
    lead(extreme_tmax) OVER (PARTITION BY station_id ORDER BY date) AS nxt, extreme_tmax AS flag, station_id, date FROM lab\n  UNION ALL SELECT 'tmin' AS variable, coalesce(extreme_tmin, false) AS today,
    lead(extreme_tmin) OVER (PARTITION BY station_id ORDER BY date) AS nxt, extreme_tmin AS flag, station_id, date FROM lab\n  UNION ALL SELECT 'precip' AS variable, coalesce(extreme_precip, false) AS today,
    lead(extreme_precip) OVER (PARTITION BY station_id ORDER BY date) AS nxt, extreme_precip AS flag, station_id, date FROM lab\n  UNION ALL SELECT 'gust' AS variable, coalesce(extreme_gust, false) AS today,
    lead(extreme_gust) OVER (PARTITION BY station_id ORDER BY date) AS nxt, extreme_gust AS flag, station_id, date FROM lab),
runs AS (SELECT variable, station_id, flag,
  sum(CASE WHEN flag THEN 0 ELSE 1 END) OVER (PARTITION BY variable, station_id ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f),
episodes AS (SELECT variable, avg(n) AS mean_episode FROM (
  SELECT variable, station_id, run, count(*) AS n FROM runs WHERE flag GROUP BY ALL) GROUP BY variable),
rates AS (SELECT variable, avg(CASE WHEN nxt THEN 1.0 ELSE 0.0 END) AS p_next,
  avg(CASE WHEN nxt THEN 1.0 ELSE 0.0 END) FILTER (WHERE today) AS p_next_given
  FROM f WHERE nxt IS NOT NULL GROUP BY variable)
SELECT 'global' AS grp, variable, p_next, p_next_given,
  CASE WHEN p_next > 0 THEN p_next_given / p_next END AS lift, coalesce(mean_episode, 0) AS mean_episode
FROM rates LEFT JOIN episodes USING (variable)
""")
# Yearly null percentage of maximum temperature for stations opened before 2002 and the rest.
NULLS_BY_COHORT_SQL = _over_panel("""
, c AS (SELECT station_id, CASE WHEN min(date) < DATE '2002-01-01' THEN 'before_2002' ELSE 'from_2002' END AS cohort
  FROM p GROUP BY station_id)
SELECT cohort, year, 100.0 * avg(CASE WHEN tmax IS NULL THEN 1.0 ELSE 0.0 END) AS null_pct, count(*) AS n_rows
FROM p JOIN c USING (station_id) GROUP BY cohort, year
""")

# Non-key columns of the clean panel, in panel order.
PANEL_VALUE_COLUMNS = [
    "name", "province", "tmean", "tmax", "tmin", "wind", "gust", "gust_dir", "rh_mean", "rh_max", "rh_min",
    "precip", "sunshine", "pressure_max", "pressure_min", "lon", "lat", "tmax_minute", "tmin_minute",
    "gust_minute", "rh_max_minute", "rh_min_minute", "pressure_max_minute", "pressure_min_minute",
    "tmax_multiple", "tmin_multiple", "gust_dir_multiple", "rh_max_multiple", "rh_min_multiple", "precip_trace",
    "precip_accumulated", "pressure_max_multiple", "pressure_min_multiple", "year", "month", "day", "doy",
    "altitude",
]

# Every panel station crossed with every day from 1 January of the first year to 31 December of the last.
_SPINE = """
, spine AS (
  SELECT s.station_id, CAST(d.day AS DATE) AS date
  FROM (SELECT DISTINCT station_id FROM p) s
  CROSS JOIN (SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31),
    INTERVAL 1 DAY)) AS day FROM p) d)
"""
CALENDAR_SPINE_SQL = _over_panel(_SPINE + "SELECT station_id, date FROM spine")
# Spine days without an observation, with the station's inventory attributes.
MISSING_DAYS_SQL = _over_panel(_SPINE + f"""
, inv AS ({INGEST_STATIONS_SQL})
SELECT spine.station_id, spine.date, inv.lat, inv.lon, inv.name, inv.province
FROM spine LEFT JOIN inv USING (station_id)
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.station_id = spine.station_id AND p.date = spine.date)
""")
# Value minus the value one and three rows earlier, for six measures including sea-level pressure.
DIFF_FEATURES_SQL = f"""
WITH lab AS ({LABEL_EXTREMES_SQL}), slp AS ({SEA_LEVEL_PRESSURE_SQL}),
x AS (SELECT lab.station_id, lab.date, lab.tmax, lab.tmin, lab.precip, lab.gust, slp.mslp_min, slp.mslp_max
  FROM lab JOIN slp USING (station_id, date))
SELECT station_id, date, """ + ", ".join(
    f"{c} - lag({c}, {n}) OVER (PARTITION BY station_id ORDER BY date) AS {c}_diff_{n}"
    for c in ("tmax", "tmin", "precip", "gust", "mslp_min", "mslp_max") for n in (1, 3)) + " FROM x"
# Mean and count of the known strict targets per variable and horizon, one global group.
TARGET_PREVALENCE_SQL = f"""
WITH t AS ({STRICT_TARGETS_SQL}),
long AS (UNPIVOT (SELECT """ + ", ".join(
    f"CAST(target_{v}_{n} AS DOUBLE) AS target_{v}_{n}" for v in ("tmax", "tmin", "precip", "gust")
    for n in (1, 3, 7)) + """ FROM t)
  ON COLUMNS(*) INTO NAME name VALUE value)
SELECT 'global' AS grp, split_part(name, '_', 2) AS variable, CAST(split_part(name, '_', 3) AS INTEGER) AS horizon,
  avg(value) AS prevalence, count(value) AS n
FROM long GROUP BY ALL
"""
# Fifty equal-width bins per measure over [min, max]; the last bin also holds the maximum.
HISTOGRAM_SQL = _over_panel("""
, v AS (UNPIVOT (SELECT tmax, tmin, precip, wind, gust FROM p) ON tmax, tmin, precip, wind, gust
  INTO NAME "column" VALUE value),
r AS (SELECT "column", CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo0,
  CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi0 FROM v GROUP BY ALL),
b AS (SELECT "column", i AS bin, lo0 + i * ((hi0 - lo0) / 50) AS lo, lo0 + (i + 1) * ((hi0 - lo0) / 50) AS hi
  FROM r CROSS JOIN range(0, 50) t(i))
SELECT b."column", CAST(b.bin AS INTEGER) AS bin, b.lo, b.hi, count(v.value) AS count
FROM b LEFT JOIN v ON v."column" = b."column" AND v.value >= b.lo AND (v.value < b.hi OR b.bin = 49)
GROUP BY ALL
""")
# Per panel station: null share of every non-key column and the first known station attributes.
NULLS_BY_STATION_SQL = _over_panel(
    "SELECT station_id, " + ", ".join(
        f"arg_min({a}, date) FILTER (WHERE {a} IS NOT NULL) AS {a}"
        for a in ("name", "province", "altitude", "lat", "lon")) + ", " + ", ".join(
        f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS share_{c}" for c in PANEL_VALUE_COLUMNS)
    + " FROM p GROUP BY station_id")
# Per panel column: share of stations that never report it and the mean per-station null share, in percent.
SENSOR_ABSENCE_SQL = f"""
WITH s AS ({NULLS_BY_STATION_SQL}),
long AS (UNPIVOT (SELECT station_id, """ + ", ".join(f"share_{c}" for c in PANEL_VALUE_COLUMNS) + """ FROM s)
  ON COLUMNS('^share_') INTO NAME name VALUE share)
SELECT substr(name, 7) AS "column", 100.0 * avg(CASE WHEN share = 1 THEN 1.0 ELSE 0.0 END) AS pct_never,
  100.0 * avg(share) AS mean_null_pct
FROM long GROUP BY name
"""
# Maximal runs of consecutive rows flagged extreme, per station and variable.
EXTREME_EPISODES_SQL = _over_labels("""
, f AS (""" + "\n  UNION ALL ".join(
    f"SELECT station_id, date, '{v}' AS variable, coalesce(extreme_{v}, false) AS flag FROM lab"
    for v in ("tmax", "tmin", "precip", "wind", "gust")) + """),
g AS (SELECT *, row_number() OVER (PARTITION BY station_id, variable ORDER BY date)
  - row_number() OVER (PARTITION BY station_id, variable, flag ORDER BY date) AS island FROM f)
SELECT station_id, variable, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS length
FROM g WHERE flag GROUP BY station_id, variable, island
""")
# One-row summary of the panel: size, stations, high stations, missing-day and null shares, years covered.
DATASET_SUMMARY_SQL = _over_panel("""
, s AS (SELECT station_id, count(*) AS n, max(altitude) AS alt, datediff('day', min(date), max(date)) + 1 AS expected
  FROM p GROUP BY station_id),
nulls AS (SELECT """ + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in PANEL_VALUE_COLUMNS) + f""" AS cells
  FROM p)
SELECT sum(n)::BIGINT AS n_rows, count(*) AS n_stations, count(*) FILTER (WHERE alt > 750) AS n_high,
  max(alt) AS max_altitude, avg((expected - n) / expected) AS mean_missing_share,
  (SELECT cells FROM nulls) / (sum(n) * {len(PANEL_VALUE_COLUMNS)}) AS mean_null_share,
  sum(n) / count(*) / 365.25 AS mean_years
FROM s
""")

# The daily reanalysis shards as one long table; copies of a key that disagree raise an error.
COMBINE_GRID_SHARDS_SQL = r"""
WITH r AS (
  SELECT regexp_replace(string_split(shard, '_daily_')[-1], '\.nc$', '') AS variable,
    CAST(valid_time AS DATE) AS date, latitude AS lat, longitude AS lon,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM grid_shards WHERE contains(shard, '_daily_'))
SELECT variable, date, lat, lon,
  CASE WHEN min(value) <> max(value) OR (count(value) > 0 AND count(value) < count(*))
    THEN error('grid copies disagree') ELSE max(value) END AS value
FROM r GROUP BY variable, date, lat, lon
"""
# Ten station measures per grid point and day from the eleven grid variables.
GRID_MEASURES_SQL = f"""
WITH g AS ({COMBINE_GRID_SHARDS_SQL}),
w AS (PIVOT g ON variable IN ('surface_pressure', 'maximum_surface_pressure', 'minimum_surface_pressure',
  '2m_temperature', 'maximum_2m_temperature', 'minimum_2m_temperature', 'total_precipitation', '10m_wind_gust',
  '10m_u_component_of_wind', '10m_v_component_of_wind', '2m_dewpoint_temperature')
  USING max(value) GROUP BY date, lat, lon)
SELECT date, lat, lon, "surface_pressure" AS mslp_mean, "maximum_surface_pressure" AS mslp_max,
  "minimum_surface_pressure" AS mslp_min, "2m_temperature" AS tmean, "maximum_2m_temperature" AS tmax,
  "minimum_2m_temperature" AS tmin, "total_precipitation" AS precip, "10m_wind_gust" AS gust,
  sqrt("10m_u_component_of_wind" ^ 2 + "10m_v_component_of_wind" ^ 2) AS wind,
  100 * (6.1094 * exp(17.625 * ("2m_dewpoint_temperature" - 273.15) / ("2m_dewpoint_temperature" - 273.15 + 243.04)))
    / (6.1094 * exp(17.625 * ("2m_temperature" - 273.15) / ("2m_temperature" - 273.15 + 243.04))) AS rh_mean
FROM w
"""
# Each spine station-day snapped to the nearest latitude, longitude and day of every variable's own axes;
# ties go to the larger axis value.
NEAREST_GRID_LOOKUP_SQL = _over_panel(_SPINE + f"""
, g AS ({COMBINE_GRID_SHARDS_SQL}),
inv AS ({INGEST_STATIONS_SQL}),
vs AS (SELECT DISTINCT g.variable, inv.station_id, inv.lat, inv.lon FROM inv CROSS JOIN (SELECT DISTINCT variable FROM g) g
  WHERE inv.lat IS NOT NULL AND inv.lon IS NOT NULL AND inv.station_id IN (SELECT station_id FROM spine)),
lat_axis AS (SELECT DISTINCT variable, lat AS a FROM g),
lon_axis AS (SELECT DISTINCT variable, lon AS a FROM g),
day_axis AS (SELECT DISTINCT variable, date AS a FROM g),
cells AS (
  SELECT vs.variable, vs.station_id,
    (SELECT arg_min(a, (abs(a - vs.lat), -a)) FROM lat_axis x WHERE x.variable = vs.variable) AS grid_lat,
    (SELECT arg_min(a, (abs(a - vs.lon), -a)) FROM lon_axis x WHERE x.variable = vs.variable) AS grid_lon
  FROM vs),
days AS (SELECT DISTINCT v.variable, s.date FROM spine s CROSS JOIN (SELECT DISTINCT variable FROM g) v),
snapped AS (
  SELECT d.variable, d.date,
    (SELECT arg_min(a, (abs(datediff('day', d.date, a)), -datediff('day', DATE '1970-01-01', a)))
     FROM day_axis x WHERE x.variable = d.variable) AS grid_date
  FROM days d)
SELECT c.variable, s.station_id, s.date, c.grid_lat, c.grid_lon, sn.grid_date, g.value
FROM spine s JOIN cells c USING (station_id)
JOIN snapped sn ON sn.variable = c.variable AND sn.date = s.date
LEFT JOIN g ON g.variable = c.variable AND g.date = sn.grid_date AND g.lat = c.grid_lat AND g.lon = c.grid_lon
""")

# Stations passing every coverage test (shares from 1990 on ≤ 0.20, missing share ≤ 0.01, open by 2010,
# still reporting in 2024, altitude ≤ 750 m), with their null shares.
_SELECTION_MEASURES = ["tmean", "tmax", "tmin", "wind", "gust", "rh_mean", "precip", "pressure_max", "pressure_min"]
SELECT_STATIONS_SQL = f"""
WITH comp AS ({STATION_COMPLETENESS_SQL}),
p AS ({CLEAN_PANEL_SQL}),
shares AS (SELECT station_id, """ + ", ".join(
    f"avg(CASE WHEN {m} IS NULL THEN 1.0 ELSE 0.0 END) AS null_share_{m}" for m in _SELECTION_MEASURES) + """
  FROM p WHERE year >= 1990 GROUP BY station_id)
SELECT shares.* FROM shares JOIN comp USING (station_id)
WHERE """ + " AND ".join(f"null_share_{m} <= 0.20" for m in _SELECTION_MEASURES) + """
  AND missing_share <= 0.01 AND first_day <= DATE '2010-01-01' AND last_day >= DATE '2024-01-01' AND altitude <= 750
"""
# Maximum and minimum temperature and precipitation of the first station (by id) over its whole record.
STATION_SLICE_SQL = _over_panel(
    "SELECT station_id, date, tmax, tmin, precip FROM p WHERE station_id = (SELECT min(station_id) FROM p)")
# The panel's maximum temperature by station, then date.
ORDERED_PANEL_SQL = _over_panel("SELECT station_id, date, tmax FROM p ORDER BY station_id, date")
# Stations with data spread evenly from 0 to 100 by missing-day share, ties broken by id.
STATION_PERCENTILES_SQL = f"""
WITH comp AS ({STATION_COMPLETENESS_SQL}),
k AS (SELECT station_id, CAST(missing_share AS DOUBLE) AS sort_value,
  row_number() OVER (ORDER BY missing_share, station_id) AS i, count(*) OVER () AS n
  FROM comp WHERE n_days > 0 AND missing_share IS NOT NULL)
SELECT station_id, sort_value, CASE WHEN n <= 1 THEN 0.0 ELSE 100.0 * (i - 1) / (n - 1) END AS position FROM k
"""
# Stations ranked by maximum-temperature null share (ties share the mean rank), one row per listed share.
STATION_NULL_RANKS_SQL = f"""
WITH s AS ({NULLS_BY_STATION_SQL}),
r AS (SELECT station_id, rank() OVER (ORDER BY share_tmax) + (count(*) OVER (PARTITION BY share_tmax) - 1) / 2.0
  AS avg_rank FROM s),
long AS (UNPIVOT (SELECT station_id, share_tmax, share_tmin, share_precip, share_wind, share_gust FROM s)
  ON share_tmax, share_tmin, share_precip, share_wind, share_gust INTO NAME "column" VALUE share)
SELECT long.station_id, long."column", r.avg_rank, long.share FROM long JOIN r USING (station_id)
"""
# Range of the province climatology's median maximum-temperature curve, highest first.
SEASONAL_AMPLITUDE_SQL = _over_labels("""
, s AS (SELECT CAST(province AS VARCHAR) AS grp, station_id, doy, quantile_cont(tmax, 0.5) AS p50
  FROM lab GROUP BY ALL),
c AS (SELECT grp, doy, avg(p50) AS p50 FROM s GROUP BY grp, doy)
SELECT grp, max(p50) - min(p50) AS amplitude FROM c GROUP BY grp
""")
# Daily mean maximum temperature and mean threshold over train and validation rows (years up to 2021).
SERIES_VS_THRESHOLD_SQL = _over_labels(
    "SELECT 'global' AS grp, date, avg(tmax) AS mean_value, avg(tmax_threshold) AS mean_threshold "
    "FROM lab WHERE year <= 2021 GROUP BY date")

# Provinces of the fused regional panel, and the panel columns curation leaves out.
_REGION = "('ALBACETE', 'CUENCA', 'GUADALAJARA', 'TOLEDO', 'CIUDAD REAL')"
_CURATION_DROPPED = ("precip_trace, precip_accumulated, pressure_max_minute, pressure_min_minute, "
                     "pressure_max_multiple, pressure_min_multiple, rh_max, rh_min, rh_max_minute, rh_min_minute, "
                     "rh_max_multiple, rh_min_multiple, gust_minute, tmax_minute, tmin_minute, tmax_multiple, "
                     "tmin_multiple, sunshine, gust_dir, gust_dir_multiple")
# Panel rows of the region's provinces in the years both the stations and the grid cover.
_SCOPED = f"""
, g AS ({COMBINE_GRID_SHARDS_SQL}),
yrs AS (SELECT greatest((SELECT min(year) FROM p), (SELECT min(year(date)) FROM g)) AS lo,
  least((SELECT max(year) FROM p), (SELECT max(year(date)) FROM g)) AS hi),
scoped AS (SELECT p.* EXCLUDE ({_CURATION_DROPPED}) FROM p, yrs WHERE province IN {_REGION} AND year BETWEEN lo AND hi)
"""
SCOPE_REGION_SQL = _over_panel(_SCOPED + "SELECT * FROM scoped")
# Cells the grid must supply in the region: null measures of observed rows plus missing spine days.
IMPUTATION_LOAD_SQL = _over_panel(_SCOPED + f"""
, slp AS ({SEA_LEVEL_PRESSURE_SQL}),
obs AS (SELECT s.station_id, s.date, s.tmean, s.tmax, s.tmin, s.wind, s.gust, s.rh_mean, s.precip,
  slp.mslp_mean, slp.mslp_max, slp.mslp_min FROM scoped s JOIN slp USING (station_id, date)),
spine AS (SELECT st.station_id, CAST(d.day AS DATE) AS date
  FROM (SELECT DISTINCT station_id FROM scoped) st
  CROSS JOIN (SELECT unnest(generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY)) AS day
    FROM yrs) d),
n AS (SELECT count(*) AS spine_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM obs WHERE obs.station_id = spine.station_id
    AND obs.date = spine.date)) AS missing FROM spine),
cells AS (UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {m} IS NULL) AS {m}" for m in (
        "tmean", "tmax", "tmin", "wind", "gust", "rh_mean", "precip", "mslp_mean", "mslp_max", "mslp_min")) + """
  FROM obs) ON COLUMNS(*) INTO NAME measure VALUE null_cells)
SELECT measure, null_cells::BIGINT AS null_cells, (null_cells + missing)::BIGINT AS to_fill,
  100.0 * (null_cells + missing) / spine_rows AS pct
FROM cells, n
""")

# Grid measures at each located panel station's nearest grid point for every spine day the grid covers.
_GRID_VARIABLES = ("'surface_pressure', 'maximum_surface_pressure', 'minimum_surface_pressure', '2m_temperature', "
                   "'maximum_2m_temperature', 'minimum_2m_temperature', 'total_precipitation', '10m_wind_gust', "
                   "'10m_u_component_of_wind', '10m_v_component_of_wind', '2m_dewpoint_temperature'")
_AT_STATIONS = f"""
, lk AS ({NEAREST_GRID_LOOKUP_SQL}),
gd AS ({COMBINE_GRID_SHARDS_SQL}),
inside AS (SELECT station_id, date, variable, value FROM lk
  WHERE date BETWEEN (SELECT min(date) FROM gd) AND (SELECT max(date) FROM gd)),
w AS (PIVOT inside ON variable IN ({_GRID_VARIABLES}) USING max(value) GROUP BY station_id, date),
gat AS (SELECT station_id, date, "surface_pressure" AS mslp_mean, "maximum_surface_pressure" AS mslp_max,
  "minimum_surface_pressure" AS mslp_min, "2m_temperature" AS tmean, "maximum_2m_temperature" AS tmax,
  "minimum_2m_temperature" AS tmin, "total_precipitation" AS precip, "10m_wind_gust" AS gust,
  sqrt("10m_u_component_of_wind" ^ 2 + "10m_v_component_of_wind" ^ 2) AS wind,
  100 * (6.1094 * exp(17.625 * ("2m_dewpoint_temperature" - 273.15) / ("2m_dewpoint_temperature" - 273.15 + 243.04)))
    / (6.1094 * exp(17.625 * ("2m_temperature" - 273.15) / ("2m_temperature" - 273.15 + 243.04))) AS rh_mean
  FROM w)
"""
GRID_AT_STATIONS_SQL = f"""
WITH inv AS ({INGEST_STATIONS_SQL}) {_AT_STATIONS}
SELECT gat.station_id, gat.date, inv.name, inv.province, gat.* EXCLUDE (station_id, date)
FROM gat LEFT JOIN inv USING (station_id)
"""
# Observed regional rows in grid units with each null measure taken from the grid; observed values win.
_FILLED = ["mslp_mean", "mslp_max", "mslp_min", "tmean", "tmax", "tmin", "precip", "wind", "gust", "rh_mean"]
FILL_MISSING_VALUES_SQL = _over_panel(_SCOPED + f"""
, slp AS ({SEA_LEVEL_PRESSURE_SQL}) {_AT_STATIONS},
obs AS (SELECT s.station_id, s.date, slp.mslp_mean * 100 AS mslp_mean, slp.mslp_max * 100 AS mslp_max,
  slp.mslp_min * 100 AS mslp_min, s.tmean + 273.15 AS tmean, s.tmax + 273.15 AS tmax, s.tmin + 273.15 AS tmin,
  s.precip / 1000 AS precip, s.wind, s.gust, s.rh_mean
  FROM scoped s JOIN slp USING (station_id, date))
SELECT obs.station_id, obs.date, """ + ", ".join(f"coalesce(obs.{m}, gat.{m}) AS {m}" for m in _FILLED) + """,
  CAST(""" + " + ".join(f"CASE WHEN obs.{m} IS NULL AND gat.{m} IS NOT NULL THEN 1 ELSE 0 END" for m in _FILLED) + """
  AS INTEGER) AS n_filled
FROM obs LEFT JOIN gat USING (station_id, date)
""")

# The region's spine days without an observation, each built wholly from the grid, with the station's
# earliest known attributes and the date's calendar parts.
_REGION_MISSING = """
, attrs AS (SELECT station_id, """ + ", ".join(
    f"arg_min({a}, date) FILTER (WHERE {a} IS NOT NULL) AS {a}"
    for a in ("name", "province", "altitude", "lat", "lon")) + """ FROM scoped GROUP BY station_id),
rspine AS (SELECT st.station_id, CAST(d.day AS DATE) AS date FROM (SELECT DISTINCT station_id FROM scoped) st
  CROSS JOIN (SELECT unnest(generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY)) AS day
    FROM yrs) d),
miss AS (SELECT * FROM rspine WHERE NOT EXISTS (
  SELECT 1 FROM scoped s WHERE s.station_id = rspine.station_id AND s.date = rspine.date)),
grid_rows AS (SELECT miss.date, miss.station_id, attrs.name, attrs.province, gat.tmean, gat.tmax, gat.tmin, gat.wind,
  gat.gust, gat.rh_mean, gat.precip, year(miss.date) AS year, month(miss.date) AS month, day(miss.date) AS day,
  dayofyear(miss.date) AS doy, attrs.altitude, attrs.lon, attrs.lat, gat.mslp_mean, gat.mslp_max, gat.mslp_min,
  'grid' AS source
  FROM miss LEFT JOIN gat USING (station_id, date) LEFT JOIN attrs USING (station_id))
"""
FILL_MISSING_DAYS_SQL = _over_panel(_SCOPED + _AT_STATIONS + _REGION_MISSING + "SELECT * FROM grid_rows")
# The fused regional panel: observed rows in grid units with null measures filled, plus grid-built missing days.
BUILD_REGIONAL_PANEL_SQL = _over_panel(_SCOPED + f"""
, slp AS ({SEA_LEVEL_PRESSURE_SQL}) {_AT_STATIONS}, obs AS (
  SELECT s.*, slp.mslp_mean * 100 AS mslp_mean, slp.mslp_max * 100 AS mslp_max, slp.mslp_min * 100 AS mslp_min
  FROM (SELECT * REPLACE (tmean + 273.15 AS tmean, tmax + 273.15 AS tmax, tmin + 273.15 AS tmin,
    precip / 1000 AS precip) FROM scoped) s JOIN slp USING (station_id, date))
""" + _REGION_MISSING + """
SELECT obs.date, obs.station_id, obs.name, obs.province, """ + ", ".join(
    f"coalesce(obs.{m}, gat.{m}) AS {m}" for m in ("tmean", "tmax", "tmin", "wind", "gust", "rh_mean", "precip")) + """,
  obs.year, obs.month, obs.day, obs.doy, obs.altitude, obs.lon, obs.lat, """ + ", ".join(
    f"coalesce(obs.{m}, gat.{m}) AS {m}" for m in ("mslp_mean", "mslp_max", "mslp_min")) + """, 'station' AS source
FROM obs LEFT JOIN gat USING (station_id, date)
UNION ALL SELECT * FROM grid_rows
""")

# Grid minus station error per measure for observed regional rows, a complete-row flag and the rain split.
SOURCE_ERRORS_SQL = _over_panel(_SCOPED + f"""
, slp AS ({SEA_LEVEL_PRESSURE_SQL}) {_AT_STATIONS},
obs AS (SELECT s.station_id, s.date, slp.mslp_mean * 100 AS mslp_mean, slp.mslp_max * 100 AS mslp_max,
  slp.mslp_min * 100 AS mslp_min, s.tmean + 273.15 AS tmean, s.tmax + 273.15 AS tmax, s.tmin + 273.15 AS tmin,
  s.precip / 1000 AS precip, s.wind, s.gust, s.rh_mean
  FROM scoped s JOIN slp USING (station_id, date))
SELECT obs.station_id, obs.date, """ + ", ".join(
    f"gat.{m} - obs.{m} AS err_{m}, abs(gat.{m} - obs.{m}) AS abs_err_{m}" for m in _FILLED) + """,
  coalesce(""" + " AND ".join(f"gat.{m} IS NOT NULL AND obs.{m} IS NOT NULL" for m in _FILLED) + """, false) AS complete,
  CASE WHEN obs.precip = 0 THEN gat.precip - obs.precip END AS precip_err_dry,
  CASE WHEN obs.precip > 0 THEN gat.precip - obs.precip END AS precip_err_wet
FROM obs LEFT JOIN gat USING (station_id, date)
""")
# Rows and share per province of the national panel (selected stations from 1990 on) and the regional panel.
RECORD_DISTRIBUTION_SQL = f"""
WITH kept AS ({SELECT_STATIONS_SQL}),
nat AS (SELECT province FROM ({CLEAN_PANEL_SQL}) p WHERE year >= 1990 AND station_id IN (SELECT station_id FROM kept)),
reg AS ({BUILD_REGIONAL_PANEL_SQL}),
rows AS (SELECT 'national' AS dataset, {_province('province')} AS value FROM nat
  UNION ALL SELECT 'regional', province FROM reg)
SELECT dataset, CAST(value AS VARCHAR) AS value, count(*) AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM rows GROUP BY dataset, value
"""

# Null count and share of every column of the clean panel ('national') and the regional panel.
_REGIONAL_COLUMNS = ["date", "station_id", "name", "province", "tmean", "tmax", "tmin", "wind", "gust", "rh_mean",
                     "precip", "year", "month", "day", "doy", "altitude", "lon", "lat", "mslp_mean", "mslp_max",
                     "mslp_min", "source"]


def _null_counts(dataset: str, source: str, columns: list[str]) -> str:
    counts = ", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in columns)
    return (f"(SELECT '{dataset}' AS dataset, \"column\", null_count, null_count / nullif(n, 0) AS null_share "
            f"FROM (UNPIVOT (SELECT count(*) AS n, {counts} FROM ({source})) ON COLUMNS(* EXCLUDE (n)) "
            f"INTO NAME \"column\" VALUE null_count))")


NULL_PROFILE_SQL = (
    _null_counts("national", CLEAN_PANEL_SQL, ["station_id", "date"] + PANEL_VALUE_COLUMNS)
    + " UNION ALL "
    + _null_counts("regional", BUILD_REGIONAL_PANEL_SQL, _REGIONAL_COLUMNS)
)

# The national curated panel: selected stations' rows from 1990 on, canonical provinces and sea-level pressure.
BUILD_NATIONAL_PANEL_SQL = f"""
WITH kept AS ({SELECT_STATIONS_SQL}), p AS ({CLEAN_PANEL_SQL}), slp AS ({SEA_LEVEL_PRESSURE_SQL})
SELECT p.date, p.station_id, p.name, {_province('p.province')} AS province, p.tmean, p.tmax, p.tmin, p.wind, p.gust,
  p.rh_mean, p.precip, p.pressure_max, p.pressure_min, p.year, p.month, p.day, p.doy, p.altitude, p.lon, p.lat,
  slp.pressure_mean, slp.mslp_mean, slp.mslp_max, slp.mslp_min
FROM p JOIN slp USING (station_id, date)
WHERE p.year >= 1990 AND p.station_id IN (SELECT station_id FROM kept)
"""

# Empirical CDF of regional precipitation (metres), station beside grid, over rows with a station value.
ECDF_SQL = _over_panel(_SCOPED + f"""
{_AT_STATIONS},
obs AS (SELECT station_id, date, precip / 1000 AS precip FROM scoped WHERE precip IS NOT NULL),
v AS (SELECT 'station' AS source, obs.precip AS value FROM obs
  UNION ALL SELECT 'grid', gat.precip FROM obs LEFT JOIN gat USING (station_id, date)),
c AS (SELECT source, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY source, value)
SELECT source, value, sum(n) OVER (PARTITION BY source ORDER BY value) / sum(n) OVER (PARTITION BY source) AS cdf
FROM c
""")

REFERENCE_SQL = {
    "clean_measures": CLEAN_MEASURES_SQL,
    "clean_precipitation": CLEAN_PRECIPITATION_SQL,
    "clean_event_times": CLEAN_EVENT_TIMES_SQL,
    "clean_wind_direction": CLEAN_WIND_DIRECTION_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "clean_coordinates": CLEAN_COORDINATES_SQL,
    "ingest_stations": INGEST_STATIONS_SQL,
    "canonical_provinces": CANONICAL_PROVINCES_SQL,
    "clean_observations": CLEAN_PANEL_SQL,
    "daily_thresholds": DAILY_THRESHOLDS_SQL,
    "global_thresholds": GLOBAL_THRESHOLDS_SQL,
    "label_extremes": LABEL_EXTREMES_SQL,
    "extreme_days_per_year": EXTREME_DAYS_PER_YEAR_SQL,
    "zero_threshold_months": ZERO_THRESHOLD_MONTHS_SQL,
    "threshold_distance": THRESHOLD_DISTANCE_SQL,
    "fill_flags": FILL_FLAGS_SQL,
    "horizon_targets": HORIZON_TARGETS_SQL,
    "station_lifespans": STATION_LIFESPANS_SQL,
    "nulls_over_time": NULLS_OVER_TIME_SQL,
    "correlation": CORRELATION_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "cyclical_time": CYCLICAL_TIME_SQL,
    "sea_level_pressure": SEA_LEVEL_PRESSURE_SQL,
    "strict_targets": STRICT_TARGETS_SQL,
    "days_since_rain": DAYS_SINCE_RAIN_SQL,
    "network_extent": NETWORK_EXTENT_SQL,
    "record_rows": RECORD_ROWS_SQL,
    "station_completeness": STATION_COMPLETENESS_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "box_stats": BOX_STATS_SQL,
    "rolling_features": ROLLING_FEATURES_SQL,
    "extreme_history": EXTREME_HISTORY_SQL,
    "exceedance_rate": EXCEEDANCE_RATE_SQL,
    "threshold_band": THRESHOLD_BAND_SQL,
    "climatology": CLIMATOLOGY_SQL,
    "extreme_persistence": EXTREME_PERSISTENCE_SQL,
    "nulls_by_cohort": NULLS_BY_COHORT_SQL,
    "calendar_spine": CALENDAR_SPINE_SQL,
    "missing_days": MISSING_DAYS_SQL,
    "diff_features": DIFF_FEATURES_SQL,
    "target_prevalence": TARGET_PREVALENCE_SQL,
    "histogram": HISTOGRAM_SQL,
    "nulls_by_station": NULLS_BY_STATION_SQL,
    "sensor_absence": SENSOR_ABSENCE_SQL,
    "extreme_episodes": EXTREME_EPISODES_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "combine_grid_shards": COMBINE_GRID_SHARDS_SQL,
    "grid_measures": GRID_MEASURES_SQL,
    "nearest_grid_lookup": NEAREST_GRID_LOOKUP_SQL,
    "select_stations": SELECT_STATIONS_SQL,
    "station_slice": STATION_SLICE_SQL,
    "ordered_panel": ORDERED_PANEL_SQL,
    "station_percentiles": STATION_PERCENTILES_SQL,
    "station_null_ranks": STATION_NULL_RANKS_SQL,
    "seasonal_amplitude": SEASONAL_AMPLITUDE_SQL,
    "series_vs_threshold": SERIES_VS_THRESHOLD_SQL,
    "scope_region": SCOPE_REGION_SQL,
    "imputation_load": IMPUTATION_LOAD_SQL,
    "grid_at_stations": GRID_AT_STATIONS_SQL,
    "fill_missing_values": FILL_MISSING_VALUES_SQL,
    "fill_missing_days": FILL_MISSING_DAYS_SQL,
    "build_regional_panel": BUILD_REGIONAL_PANEL_SQL,
    "source_errors": SOURCE_ERRORS_SQL,
    "record_distribution": RECORD_DISTRIBUTION_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "build_national_panel": BUILD_NATIONAL_PANEL_SQL,
    "ecdf": ECDF_SQL,
}
