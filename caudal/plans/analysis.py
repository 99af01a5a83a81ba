"""Analyses of the feeds and feature tables: profiles, decompositions, correlations,
Granger tests, collinearity and outlier diagnostics.

Every job reads the landed feeds, conforms them and runs one operator plan, so
its work grows with the tables. Series analyses run per region or per
reservoir: a hydrological question (does climate lead stored energy?) is asked
of each series, never of interleaved rows, except in the pooled job, which
deliberately reads the whole table in its stored row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.operators.correlation import (correlation_matrix, cross_correlation, peak_lag,
                                          rolling_correlation, tidy_correlations)
from caudal.operators.decompose import decompose
from caudal.operators.features import mean_center
from caudal.operators.inference import granger_tests, granger_verdict, variance_inflation
from caudal.operators.profile import (box_stats, describe_categorical, describe_numeric, downsample_monthly,
                                      head_rows, iqr_outliers, kernel_density, null_profile, pair_density,
                                      series_outliers, value_counts)
from caudal.operators.select import select_by_type, sort_by_score
from caudal.plans.climate import monthly_climate
from caudal.plans.features import (REGIONAL_MEASURES, conformed_detail, conformed_regional)
from caudal.plans.feeds import (STORAGE_CLEAN_COLUMNS, clean_inflow_feed, clean_reservoir_directory,
                                clean_storage_feed, current_storage)
from caudal.schemas import INFLOW_MEASURES, STORAGE_MEASURES
from caudal.sources.tables import read_feed

VOLUME = "VolumenUtilDiarioEnergia"
CLIMATE = ["SST", "ANOM"]
DENSITY_COLUMNS = [*STORAGE_MEASURES, "SST", "ANOM"]
REGIONAL_VARIABLES = [*REGIONAL_MEASURES, "Dia", "Mes", "Anio"]
REGIONAL_NAMES = [*REGIONAL_MEASURES, "Dia", "Mes", "Año"]
DETAIL_VARIABLES = [*STORAGE_MEASURES, "SST", "ANOM", "latitude", "longitude", "Dia", "Mes", "Anio"]
DETAIL_NAMES = [*STORAGE_MEASURES, "SST", "ANOM", "latitude", "longitude", "Dia", "Mes", "Año"]
VIF_FEATURES = [c for c in REGIONAL_VARIABLES if c != VOLUME]
VIF_NAMES = [c for c in REGIONAL_NAMES if c != VOLUME]


# Profiles of the cleansed feeds.

def profile_feeds_numeric(spark: SparkSession, source_dir: str, approx: bool = False) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column of the three feeds."""
    feeds = {"climate": monthly_climate, "storage": clean_storage_feed, "inflows": clean_inflow_feed}
    cleansed = [(name, select_by_type(feed(spark, source_dir), ["numeric"])) for name, feed in feeds.items()]
    parts = [describe_numeric(df, df.columns, approx, name) for name, df in cleansed]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def profile_feeds_numeric_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``profile_feeds_numeric`` with quartiles from a bounded-rank-error summary."""
    return profile_feeds_numeric(spark, source_dir, approx=True)


def _text_feeds(spark: SparkSession, source_dir: str):
    feeds = {"storage": clean_storage_feed, "inflows": clean_inflow_feed, "directory": clean_reservoir_directory}
    cleansed = [(name, select_by_type(feed(spark, source_dir), ["text"])) for name, feed in feeds.items()]
    return [(name, df, df.columns) for name, df in cleansed]


def profile_feeds_categorical(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, unique, top and freq of every text column of the storage, inflow and directory feeds."""
    parts = [describe_categorical(df, cols, name) for name, df, cols in _text_feeds(spark, source_dir)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def category_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of each distinct value of each text column of the three feeds."""
    parts = [value_counts(df, cols, name) for name, df, cols in _text_feeds(spark, source_dir)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, non-null count and row count of every column of each cleansed feed."""
    parts = [
        null_profile(monthly_climate(spark, source_dir), "climate"),
        null_profile(clean_storage_feed(spark, source_dir), "storage"),
        null_profile(clean_inflow_feed(spark, source_dir), "inflows"),
        null_profile(clean_reservoir_directory(spark, source_dir), "directory"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_head_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the cleansed storage feed in date order."""
    return head_rows(clean_storage_feed(spark, source_dir), STORAGE_CLEAN_COLUMNS, n)


STORAGE_MONTHLY = {"VolumenUtilDiarioEnergia": "mean", "CapacidadUtilEnergia": "max",
                   "VertimientosEnergia": "sum", "VolumenTotalEnergia": "sum"}
INFLOW_MONTHLY = {"AportesHidricosEnergia": "max", "PromedioAcumuladoEnergia": "mean",
                  "MediaHistoricaEnergia": "mean"}


def monthly_storage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed storage feed downsampled to one row per observed month."""
    return downsample_monthly(clean_storage_feed(spark, source_dir), "Fecha", STORAGE_MONTHLY)


def monthly_inflow_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed inflow feed downsampled to one row per observed month."""
    return downsample_monthly(clean_inflow_feed(spark, source_dir), "Fecha", INFLOW_MONTHLY)


def reservoir_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current storage downsampled to one row per reservoir and observed month."""
    current = current_storage(read_feed(spark, source_dir, "storage_daily"))
    out = downsample_monthly(current, "Fecha", STORAGE_MONTHLY, by=["CodigoEmbalse"], count_as="days")
    return out.select("CodigoEmbalse", "Fecha", "days", *STORAGE_MONTHLY)


# Decompositions (period tables: one row per month).

def climate_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """ANOM additively and SST multiplicatively into trend, seasonal and residual."""
    monthly = monthly_climate(spark, source_dir)
    return decompose(monthly, "Date", ["ANOM", "SST"], 12, {"ANOM": "additive", "SST": "multiplicative"})


def storage_monthly_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly stored energy, spills and total volume, additively."""
    monthly = monthly_storage_summary(spark, source_dir)
    return decompose(monthly, "Fecha", ["VolumenUtilDiarioEnergia", "VertimientosEnergia", "VolumenTotalEnergia"],
                     12, "additive")


def inflow_monthly_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly inflow measures, multiplicatively."""
    monthly = monthly_inflow_summary(spark, source_dir)
    return decompose(monthly, "Fecha", INFLOW_MEASURES, 12, "multiplicative")


# Correlations.

def regional_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of every pair of the regional table's twelve numeric columns."""
    return correlation_matrix(conformed_regional(spark, source_dir), REGIONAL_VARIABLES, REGIONAL_NAMES)


def detail_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of every pair of the detail table's eleven numeric columns."""
    return correlation_matrix(conformed_detail(spark, source_dir), DETAIL_VARIABLES, DETAIL_NAMES)


def tidy_feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regional correlations ranked strongest first, without diagonal or undefined r."""
    ranked = tidy_correlations(regional_correlation_matrix(spark, source_dir))
    return sort_by_score(ranked, "abs_r", ["variable_1", "variable_2"])


def regional_cross_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, storage cross-correlated with earlier SST and ANOM at every lag."""
    return cross_correlation(conformed_regional(spark, source_dir), VOLUME, CLIMATE, "Fecha",
                             ["RegionHidrologica"])


def regional_peak_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and predictor, the lag of the largest cross-correlation."""
    return peak_lag(regional_cross_correlation(spark, source_dir), ["RegionHidrologica"])


def detail_cross_correlation(spark: SparkSession, source_dir: str, max_lag: int | None = None) -> DataFrame:
    """Per reservoir, storage cross-correlated with earlier SST and ANOM up to ``max_lag``."""
    return cross_correlation(conformed_detail(spark, source_dir), VOLUME, CLIMATE, "Fecha", ["CodigoEmbalse"],
                             max_lag=max_lag)


def detail_peak_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reservoir and predictor, the lag of the largest cross-correlation."""
    return peak_lag(detail_cross_correlation(spark, source_dir), ["CodigoEmbalse"])


def regional_rolling_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, trailing 30-row r of storage with SST and ANOM."""
    return rolling_correlation(conformed_regional(spark, source_dir), VOLUME, CLIMATE, ["Fecha"],
                               ["RegionHidrologica"]).select("RegionHidrologica", "Fecha", "predictor", "r")


def detail_rolling_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reservoir, trailing 30-row r of storage with SST and ANOM."""
    return rolling_correlation(conformed_detail(spark, source_dir), VOLUME, CLIMATE, ["Fecha"],
                               ["CodigoEmbalse"]).select("CodigoEmbalse", "Fecha", "predictor", "r")


def pooled_rolling_correlation_file_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 30-row r over the whole regional table in its stored order (date, then
    region), regions interleaved: a pooled view across regions. SST and ANOM are each
    centred on their table means first (which does not change r)."""
    regional = mean_center(conformed_regional(spark, source_dir), CLIMATE, suffix="_centered")
    out = rolling_correlation(regional, VOLUME, ["SST_centered", "ANOM_centered"],
                              ["Fecha", "RegionHidrologica"], by=(), names=CLIMATE)
    return out.select("Fecha", "RegionHidrologica", "predictor", "r")


def mean_centered_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """SST and ANOM of the regional table centred on their whole-table means."""
    regional = mean_center(conformed_regional(spark, source_dir), CLIMATE, suffix="_centered")
    return regional.select("Fecha", "RegionHidrologica", "SST_centered", "ANOM_centered")


# Granger tests.

def regional_granger_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, predictor and lag 1..5: Granger F-test of climate on storage."""
    return granger_tests(conformed_regional(spark, source_dir), VOLUME, ["ANOM", "SST"], "Fecha",
                         ["RegionHidrologica"])


def regional_granger_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and predictor: whether all five lag p-values are below 0.05."""
    return granger_verdict(regional_granger_tests(spark, source_dir), ["RegionHidrologica"])


def detail_granger_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reservoir, predictor and lag 1..5: Granger F-test of climate on storage."""
    return granger_tests(conformed_detail(spark, source_dir), VOLUME, ["ANOM", "SST"], "Fecha",
                         ["CodigoEmbalse"])


def detail_granger_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reservoir and predictor: whether all five lag p-values are below 0.05."""
    return granger_verdict(detail_granger_tests(spark, source_dir), ["CodigoEmbalse"])


# Collinearity and outliers.

def feature_vif(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uncentred variance inflation factor of each regional model feature."""
    return _vif(spark, source_dir, centered=False)


def feature_vif_centered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centred variance inflation factor of each regional model feature."""
    return _vif(spark, source_dir, centered=True)


def _vif(spark, source_dir, centered):
    regional = conformed_regional(spark, source_dir).select(
        *[F.col(c).alias(n) for c, n in zip(VIF_FEATURES, VIF_NAMES)])
    return variance_inflation(regional, VIF_NAMES, centered=centered)


def iqr_outliers_job(spark: SparkSession, source_dir: str, approx: bool = False) -> DataFrame:
    """Detail observations outside their measure's interquartile fences."""
    return iqr_outliers(conformed_detail(spark, source_dir), STORAGE_MEASURES, ["Fecha", "CodigoEmbalse"],
                        approx=approx)


def iqr_outliers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``iqr_outliers_job`` with quartiles from a bounded-rank-error summary."""
    return iqr_outliers_job(spark, source_dir, approx=True)


def reservoir_iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail observations outside their own reservoir's fences, with the fences."""
    return series_outliers(conformed_detail(spark, source_dir), STORAGE_MEASURES, ["Fecha", "CodigoEmbalse"],
                           ["CodigoEmbalse"])


def box_stats_job(spark: SparkSession, source_dir: str, approx: bool = False) -> DataFrame:
    """Box-plot statistics of usable stored energy per region."""
    return box_stats(conformed_detail(spark, source_dir), VOLUME, ["RegionHidrologica"], approx=approx)


def box_stats_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``box_stats_job`` with quartiles from a bounded-rank-error summary."""
    return box_stats_job(spark, source_dir, approx=True)


def pair_density_job(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Two-dimensional bin counts of each pair of storage and climate measures."""
    return pair_density(conformed_detail(spark, source_dir), DENSITY_COLUMNS, bins)


def kernel_density_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of each storage and climate measure on a 200-point grid."""
    return kernel_density(conformed_detail(spark, source_dir), DENSITY_COLUMNS)


# Reference statements in DuckDB SQL over the landed tables, used by the tests.

def _reference_sql() -> dict[str, str]:
    from caudal.plans.climate import INGEST_CLIMATE_INDEX_SQL
    from caudal.plans.features import DETAIL_FEATURES_SQL, REGIONAL_FEATURES_SQL
    from caudal.plans.feeds import (CLEAN_INFLOW_FEED_SQL, CLEAN_RESERVOIR_DIRECTORY_SQL,
                                    CLEAN_STORAGE_FEED_SQL, STORAGE_CURRENT_UPSERT_SQL)

    sql: dict[str, str] = {}
    numeric = [("climate", "c", CLIMATE), ("storage", "s", STORAGE_MEASURES), ("inflows", "i", INFLOW_MEASURES)]
    base = (f"WITH c AS ({INGEST_CLIMATE_INDEX_SQL}), s AS ({CLEAN_STORAGE_FEED_SQL}), "
            f"i AS ({CLEAN_INFLOW_FEED_SQL}), d AS ({CLEAN_RESERVOIR_DIRECTORY_SQL})\n")
    parts = []
    for ds, alias, cols in numeric:
        for col in cols:
            parts.append(
                f"SELECT '{ds}' AS dataset, '{col}' AS \"column\", count({col}) AS count, avg({col}) AS mean, "
                f"stddev_samp({col}) AS std, min({col}) AS min, quantile_cont({col}, 0.25) AS p25, "
                f"quantile_cont({col}, 0.5) AS p50, quantile_cont({col}, 0.75) AS p75, max({col}) AS max "
                f"FROM {alias}")
    sql["profile_feeds_numeric"] = base + "\nUNION ALL\n".join(parts)

    text = [("storage", "s", ["CodigoEmbalse", "RegionHidrologica"]),
            ("inflows", "i", ["CodigoSerieHidrologica", "RegionHidrologica"]),
            ("directory", "d", ["CodigoEmbalse", "NombreEmbalse"])]
    freq, cat = [], []
    for ds, alias, cols in text:
        for col in cols:
            vc = f"(SELECT {col} AS value, count(*) AS cnt FROM {alias} WHERE {col} IS NOT NULL GROUP BY 1)"
            freq.append(f"SELECT '{ds}' AS dataset, '{col}' AS \"column\", value, cnt AS count FROM {vc}")
            cat.append(f"SELECT '{ds}' AS dataset, '{col}' AS \"column\", coalesce(sum(cnt), 0) AS count, "
                       f"count(value) AS \"unique\", first(value ORDER BY cnt DESC, value ASC) AS top, "
                       f"max(cnt) AS freq FROM {vc}")
    sql["category_frequencies"] = base + "\nUNION ALL\n".join(freq)
    sql["profile_feeds_categorical"] = base + "\nUNION ALL\n".join(cat)

    layouts = [("climate", "c", [("Date", "date"), ("SST", "double"), ("ANOM", "double")]),
               ("storage", "s", [("Fecha", "date"), ("CodigoEmbalse", "string"), ("RegionHidrologica", "string")]
                + [(m, "double") for m in STORAGE_MEASURES]),
               ("inflows", "i", [("Fecha", "date"), ("CodigoSerieHidrologica", "string"),
                                 ("RegionHidrologica", "string")] + [(m, "double") for m in INFLOW_MEASURES]),
               ("directory", "d", [("CodigoEmbalse", "string"), ("NombreEmbalse", "string")])]
    nulls = [f"SELECT '{ds}' AS dataset, '{col}' AS \"column\", '{typ}' AS data_type, count({col}) AS non_null, "
             f"count(*) AS rows FROM {alias}" for ds, alias, cols in layouts for col, typ in cols]
    sql["column_null_profile"] = base + "\nUNION ALL\n".join(nulls)

    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["Fecha", "CodigoEmbalse", "RegionHidrologica",
                                                        *STORAGE_MEASURES])
    sql["feed_head_rows"] = (f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) "
                             f"AS position, * FROM ({CLEAN_STORAGE_FEED_SQL})) WHERE position <= 5")
    sql["monthly_storage_summary"] = (
        "SELECT CAST(date_trunc('month', Fecha) AS DATE) AS Fecha, avg(VolumenUtilDiarioEnergia) AS "
        "VolumenUtilDiarioEnergia, max(CapacidadUtilEnergia) AS CapacidadUtilEnergia, "
        "coalesce(sum(VertimientosEnergia), 0) AS VertimientosEnergia, "
        f"coalesce(sum(VolumenTotalEnergia), 0) AS VolumenTotalEnergia FROM ({CLEAN_STORAGE_FEED_SQL}) GROUP BY 1")
    sql["monthly_inflow_summary"] = (
        "SELECT CAST(date_trunc('month', Fecha) AS DATE) AS Fecha, max(AportesHidricosEnergia) AS "
        "AportesHidricosEnergia, avg(PromedioAcumuladoEnergia) AS PromedioAcumuladoEnergia, "
        f"avg(MediaHistoricaEnergia) AS MediaHistoricaEnergia FROM ({CLEAN_INFLOW_FEED_SQL}) GROUP BY 1")
    sql["reservoir_monthly_summary"] = (
        "SELECT CodigoEmbalse, CAST(date_trunc('month', Fecha) AS DATE) AS Fecha, count(*) AS days, "
        "avg(VolumenUtilDiarioEnergia) AS VolumenUtilDiarioEnergia, max(CapacidadUtilEnergia) AS "
        "CapacidadUtilEnergia, coalesce(sum(VertimientosEnergia), 0) AS VertimientosEnergia, "
        "coalesce(sum(VolumenTotalEnergia), 0) AS VolumenTotalEnergia "
        f"FROM ({STORAGE_CURRENT_UPSERT_SQL}) GROUP BY 1, 2")

    det = f"WITH t AS MATERIALIZED ({DETAIL_FEATURES_SQL})\n"
    reg = f"WITH t AS MATERIALIZED ({REGIONAL_FEATURES_SQL})\n"
    longs = " UNION ALL ".join(f"SELECT Fecha, CodigoEmbalse, '{m}' AS \"column\", {m} AS value FROM t "
                               f"WHERE {m} IS NOT NULL" for m in STORAGE_MEASURES)
    sql["iqr_outliers"] = det + (
        f", l AS ({longs}), q AS (SELECT \"column\", quantile_cont(value, 0.25) AS q1, "
        "quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1) "
        "SELECT Fecha, CodigoEmbalse, l.\"column\", value FROM l JOIN q USING (\"column\") "
        "WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)")
    sql["reservoir_iqr_outliers"] = det + (
        f", l AS ({longs}), q AS (SELECT CodigoEmbalse, \"column\", quantile_cont(value, 0.25) AS q1, "
        "quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1, 2), "
        "f AS (SELECT CodigoEmbalse, \"column\", q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q) "
        "SELECT Fecha, CodigoEmbalse, \"column\", value, lower, upper FROM l JOIN f USING (CodigoEmbalse, \"column\") "
        "WHERE value < lower OR value > upper")
    sql["box_stats"] = det + (
        ", r AS (SELECT RegionHidrologica, VolumenUtilDiarioEnergia AS v FROM t "
        "WHERE RegionHidrologica IS NOT NULL AND VolumenUtilDiarioEnergia IS NOT NULL), "
        "q AS (SELECT RegionHidrologica, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, "
        "quantile_cont(v, 0.75) AS q3 FROM r GROUP BY 1) "
        "SELECT q.RegionHidrologica, n, q1, median, q3, "
        "min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker, "
        "max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, "
        "count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers "
        "FROM r JOIN q USING (RegionHidrologica) GROUP BY q.RegionHidrologica, n, q1, median, q3")

    def matrix(prefix, cols, names):
        rows = []
        for i, (a, na) in enumerate(zip(cols, names)):
            for b, nb in zip(cols[i:], names[i:]):
                if a == b:
                    r = f"CASE WHEN count({a}) >= 2 AND max({a}) > min({a}) THEN 1.0 END"
                else:
                    ok = (f"regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0")
                    r = f"CASE WHEN {ok} THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
                rows.append(f"SELECT '{na}' AS a, '{nb}' AS b, {r} AS r FROM t")
        tri = "\nUNION ALL\n".join(rows)
        return prefix + (f", tri AS ({tri}) SELECT a AS variable_1, b AS variable_2, r FROM tri "
                         "UNION ALL SELECT b, a, r FROM tri WHERE a <> b")

    sql["regional_correlation_matrix"] = matrix(reg, REGIONAL_VARIABLES, REGIONAL_NAMES)
    sql["detail_correlation_matrix"] = matrix(det, DETAIL_VARIABLES, DETAIL_NAMES)
    sql["tidy_feature_correlations"] = (
        f"SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, variable_1, variable_2) AS INTEGER) AS position, "
        f"variable_1, variable_2, r, abs(r) AS abs_r FROM ({sql['regional_correlation_matrix']}) "
        "WHERE variable_1 <> variable_2 AND r IS NOT NULL")
    sql["mean_centered_climate"] = reg + (
        "SELECT Fecha, RegionHidrologica, SST - (SELECT avg(SST) FROM t) AS SST_centered, "
        "ANOM - (SELECT avg(ANOM) FROM t) AS ANOM_centered FROM t")

    def rolling(prefix, key):
        parts = []
        for p in CLIMATE:
            w = f"(PARTITION BY {key} ORDER BY Fecha ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
            ok = (f"count(*) OVER {w} = 30 AND regr_count({p}, {VOLUME}) OVER {w} = 30 "
                  f"AND max({p}) OVER {w} > min({p}) OVER {w} "
                  f"AND max({VOLUME}) OVER {w} > min({VOLUME}) OVER {w}")
            r = (f"regr_sxy({p}, {VOLUME}) OVER {w} / sqrt(regr_sxx({p}, {VOLUME}) OVER {w} * "
                 f"regr_syy({p}, {VOLUME}) OVER {w})")
            parts.append(f"SELECT {key}, Fecha, '{p}' AS predictor, CASE WHEN {ok} THEN {r} END AS r FROM t")
        return prefix + "\nUNION ALL\n".join(parts)

    sql["regional_rolling_correlation"] = rolling(reg, "RegionHidrologica")
    sql["detail_rolling_correlation"] = rolling(det, "CodigoEmbalse")

    dens = ["VolumenUtilDiarioEnergia", "CapacidadUtilEnergia", "VolumenTotalEnergia", "VertimientosEnergia",
            "SST", "ANOM"]
    bins = []
    for i, a in enumerate(dens):
        for b in dens[i + 1:]:
            def bin_of(c):
                return (f"CASE WHEN (SELECT max({c}) FROM t) = (SELECT min({c}) FROM t) THEN 1 ELSE "
                        f"least(CAST(floor(({c} - (SELECT min({c}) FROM t)) / ((SELECT max({c}) FROM t) - "
                        f"(SELECT min({c}) FROM t)) * 20) AS INTEGER) + 1, 20) END")
            bins.append(f"SELECT '{a}' AS column_x, '{b}' AS column_y, {bin_of(a)} AS bin_x, {bin_of(b)} AS bin_y, "
                        f"count(*) AS count FROM t WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 3, 4")
    sql["pair_density"] = det + "\nUNION ALL\n".join(bins)
    kde = []
    for c in dens:
        kde.append(
            f"SELECT '{c}' AS \"column\", CAST(g.j AS INTEGER) AS point, "
            f"s.lo - 3 * s.h + g.j * ((s.hi - s.lo) + 6 * s.h) / 199 AS x, "
            f"sum(exp(-0.5 * pow((s.lo - 3 * s.h + g.j * ((s.hi - s.lo) + 6 * s.h) / 199 - v.{c}) / s.h, 2)) "
            f"/ sqrt(2 * pi())) / (s.n * s.h) AS density "
            f"FROM (SELECT count({c}) AS n, min({c}) AS lo, max({c}) AS hi, "
            f"stddev_samp({c}) * pow(count({c}), -0.2) AS h FROM t) s, range(200) g(j), "
            f"(SELECT {c} FROM t WHERE {c} IS NOT NULL) v WHERE s.n >= 2 AND s.h > 0 GROUP BY 1, 2, 3, s.n, s.h")
    sql["kernel_density"] = det + "\nUNION ALL\n".join(kde)
    return sql


REFERENCE_SQL = _reference_sql()
PROFILE_FEEDS_NUMERIC_SQL = REFERENCE_SQL["profile_feeds_numeric"]
PROFILE_FEEDS_CATEGORICAL_SQL = REFERENCE_SQL["profile_feeds_categorical"]
CATEGORY_FREQUENCIES_SQL = REFERENCE_SQL["category_frequencies"]
COLUMN_NULL_PROFILE_SQL = REFERENCE_SQL["column_null_profile"]
FEED_HEAD_ROWS_SQL = REFERENCE_SQL["feed_head_rows"]
MONTHLY_STORAGE_SUMMARY_SQL = REFERENCE_SQL["monthly_storage_summary"]
MONTHLY_INFLOW_SUMMARY_SQL = REFERENCE_SQL["monthly_inflow_summary"]
RESERVOIR_MONTHLY_SUMMARY_SQL = REFERENCE_SQL["reservoir_monthly_summary"]
IQR_OUTLIERS_SQL = REFERENCE_SQL["iqr_outliers"]
RESERVOIR_IQR_OUTLIERS_SQL = REFERENCE_SQL["reservoir_iqr_outliers"]
BOX_STATS_SQL = REFERENCE_SQL["box_stats"]
REGIONAL_CORRELATION_MATRIX_SQL = REFERENCE_SQL["regional_correlation_matrix"]
DETAIL_CORRELATION_MATRIX_SQL = REFERENCE_SQL["detail_correlation_matrix"]
TIDY_FEATURE_CORRELATIONS_SQL = REFERENCE_SQL["tidy_feature_correlations"]
MEAN_CENTERED_CLIMATE_SQL = REFERENCE_SQL["mean_centered_climate"]
REGIONAL_ROLLING_CORRELATION_SQL = REFERENCE_SQL["regional_rolling_correlation"]
DETAIL_ROLLING_CORRELATION_SQL = REFERENCE_SQL["detail_rolling_correlation"]
PAIR_DENSITY_SQL = REFERENCE_SQL["pair_density"]
KERNEL_DENSITY_SQL = REFERENCE_SQL["kernel_density"]


def _decomposition_sql(source_sql: str, time_col: str, measures: dict[str, bool]) -> str:
    """DuckDB statement of the classical 2x12 decomposition; ``measures`` maps a column to
    whether it is multiplicative."""
    long = " UNION ALL ".join(f"SELECT '{m}' AS measure, {time_col} AS tc, CAST({m} AS DOUBLE) AS observed, "
                              f"{str(mult).lower()} AS mult FROM src" for m, mult in measures.items())
    w = "PARTITION BY measure ORDER BY tc"
    return (f"WITH src AS ({source_sql}), lg AS ({long}), "
            f"w AS (SELECT *, row_number() OVER ({w}) - 1 AS pos, "
            f"CASE WHEN count(observed) OVER ({w} ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13 THEN "
            f"(sum(observed) OVER ({w} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) + 0.5 * "
            f"(lag(observed, 6) OVER ({w}) + lead(observed, 6) OVER ({w}))) / 12 END AS trend, "
            f"date_diff('month', lag(tc) OVER ({w}), tc) AS step FROM lg), "
            "v AS (SELECT measure, count(*) >= 24 AND bool_and(coalesce(step, 1) = 1) AND count(observed) = count(*) "
            "AND (NOT bool_or(mult) OR min(observed) > 0) AS valid FROM w GROUP BY 1), "
            "d AS (SELECT *, CASE WHEN mult THEN observed / trend ELSE observed - trend END AS detr FROM w), "
            "ph AS (SELECT measure, pos % 12 AS phase, avg(detr) AS pm FROM d GROUP BY 1, 2), "
            "c AS (SELECT measure, avg(pm) AS center FROM ph GROUP BY 1), "
            "x AS (SELECT d.*, v.valid, CASE WHEN d.mult THEN ph.pm / c.center ELSE ph.pm - c.center END AS seas "
            "FROM d JOIN v USING (measure) JOIN ph ON d.measure = ph.measure AND d.pos % 12 = ph.phase "
            "JOIN c ON c.measure = d.measure) "
            f"SELECT measure, tc AS {time_col}, observed, CASE WHEN valid THEN trend END AS trend, "
            "CASE WHEN valid THEN seas END AS seasonal, CASE WHEN valid THEN (CASE WHEN mult THEN "
            "observed / (trend * seas) ELSE observed - trend - seas END) END AS resid FROM x")


def _decomposition_queries() -> dict[str, str]:
    from caudal.plans.climate import INGEST_CLIMATE_INDEX_SQL
    return {
        "climate_decomposition": _decomposition_sql(INGEST_CLIMATE_INDEX_SQL, "Date", {"ANOM": False, "SST": True}),
        "storage_monthly_decomposition": _decomposition_sql(
            MONTHLY_STORAGE_SUMMARY_SQL, "Fecha",
            {"VolumenUtilDiarioEnergia": False, "VertimientosEnergia": False, "VolumenTotalEnergia": False}),
        "inflow_monthly_decomposition": _decomposition_sql(
            MONTHLY_INFLOW_SUMMARY_SQL, "Fecha", {m: True for m in INFLOW_MEASURES}),
    }


_DECOMPOSITIONS = _decomposition_queries()
CLIMATE_DECOMPOSITION_SQL = _DECOMPOSITIONS["climate_decomposition"]
STORAGE_MONTHLY_DECOMPOSITION_SQL = _DECOMPOSITIONS["storage_monthly_decomposition"]
INFLOW_MONTHLY_DECOMPOSITION_SQL = _DECOMPOSITIONS["inflow_monthly_decomposition"]
