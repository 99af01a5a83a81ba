"""Warm and cold episodes of the climate index, and how storage and inflow behave in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.operators.runs import month_number, months_covered, number_runs
from caudal.plans.climate import INGEST_CLIMATE_INDEX_SQL, monthly_climate
from caudal.plans.features import FILL_INFLOW_GAPS_SQL, fill_inflow_series
from caudal.plans.feeds import STORAGE_CURRENT_UPSERT_SQL, current_inflows, current_storage
from caudal.sources.tables import read_feed

#: The index publisher's thresholds: an anomaly this far from zero, for this many months in a row.
THRESHOLD = 0.5
MIN_MONTHS = 5
REGION = "RegionHidrologica"


def find_episodes(monthly: DataFrame, threshold: float = THRESHOLD, min_months: int = MIN_MONTHS) -> DataFrame:
    """Runs of at least ``min_months`` months in a row that are all warm or all cold.

    A missing month or anomaly ends a run; a run at the end of the index counts with the months
    it has. ``peak_anom`` is the anomaly farthest from zero, at its earliest month.
    """
    phase = F.when(F.col("ANOM") >= threshold, "warm").when(F.col("ANOM") <= -threshold, "cold")
    months = monthly.withColumn("phase", phase).where("phase IS NOT NULL")
    # The greatest of (distance, -day) is the largest distance, earliest first.
    peak = F.max(F.struct(F.abs("ANOM"), -F.unix_date("Date"), "ANOM", "Date"))
    return (number_runs(months, month_number("Date"), ["phase"]).groupBy("phase", "run").agg(
        F.min("Date").alias("first_month"), F.max("Date").alias("last_month"), F.count("*").cast("int").alias("months"),
        peak.alias("peak")).where(F.col("months") >= min_months)
        .select("phase", "first_month", "last_month", "months", F.col("peak.ANOM").alias("peak_anom"),
                F.col("peak.Date").alias("peak_month")))


def phase_of_months(monthly: DataFrame) -> DataFrame:
    """Every month of the index as ``month`` with its phase: that of the episode covering it, or 'neutral'."""
    covered = months_covered(find_episodes(monthly), "first_month", "last_month", ["phase"])
    return (monthly.select(F.trunc("Date", "month").alias("month")).join(covered, "month", "left")
            .withColumn("phase", F.coalesce("phase", F.lit("neutral"))))


def _ratio(upper, lower):
    """The quotient of two sums over the rows that have both; null without such rows or for a zero divisor."""
    both = F.col(upper).isNotNull() & F.col(lower).isNotNull()
    return F.sum(F.when(both, F.col(upper))) / F.nullif(F.sum(F.when(both, F.col(lower))), F.lit(0.0))


def phase_response(storage: DataFrame, inflows: DataFrame, months: DataFrame) -> DataFrame:
    """Fill, share of spilling days and inflow against its long-run mean, per region and climate phase.

    ``months`` gives the phase of each month. Facts in other months or without a region are left out. Both
    facts are reduced before they are shuffled; a region and phase with only one kind of fact keeps its row.
    """
    def in_phase(facts: DataFrame) -> DataFrame:
        # One row per month of the index: a calendar bound.
        return (facts.where(F.col(REGION).isNotNull()).withColumn("month", F.trunc("Fecha", "month"))
                .join(F.broadcast(months), "month").groupBy(REGION, "phase"))

    spills = F.col("VertimientosEnergia")
    held = in_phase(storage).agg(
        F.count("*").alias("storage_rows"), _ratio("VolumenUtilDiarioEnergia", "CapacidadUtilEnergia").alias("fill"),
        (F.count_if(spills > 0) / F.nullif(F.count(spills), F.lit(0))).alias("spill_share"))
    came = in_phase(inflows).agg(F.count("*").alias("inflow_rows"),
                                 _ratio("AportesHidricosEnergia", "MediaHistoricaEnergia").alias("inflow_ratio"))
    return held.join(came, [REGION, "phase"], "full").select(
        REGION, "phase", F.coalesce("storage_rows", F.lit(0)).alias("storage_rows"), "fill", "spill_share",
        F.coalesce("inflow_rows", F.lit(0)).alias("inflow_rows"), "inflow_ratio")


def climate_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warm and cold episodes of the climate index with their length and peak."""
    return find_episodes(monthly_climate(spark, source_dir))


def climate_phase_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill, spilling and inflow per region in warm, cold and neutral phases."""
    return phase_response(current_storage(read_feed(spark, source_dir, "storage_daily")),
                          fill_inflow_series(current_inflows(read_feed(spark, source_dir, "inflow_daily"))),
                          phase_of_months(monthly_climate(spark, source_dir)))


# Reference statements in DuckDB SQL over the landed tables, used by the tests.
CLIMATE_EPISODES_SQL = f"""
WITH m AS (SELECT *, CASE WHEN ANOM >= 0.5 THEN 'warm' WHEN ANOM <= -0.5 THEN 'cold' END AS phase,
                  year(Date) * 12 + month(Date) AS n FROM ({INGEST_CLIMATE_INDEX_SQL})),
r AS (SELECT *, n - row_number() OVER (PARTITION BY phase ORDER BY n) AS run FROM m WHERE phase IS NOT NULL)
SELECT phase, min(Date) AS first_month, max(Date) AS last_month, CAST(count(*) AS INTEGER) AS months,
       arg_max(ANOM, (abs(ANOM), -n)) AS peak_anom, arg_max(Date, (abs(ANOM), -n)) AS peak_month
FROM r GROUP BY phase, run HAVING count(*) >= 5
"""

CLIMATE_PHASE_RESPONSE_SQL = f"""
WITH e AS ({CLIMATE_EPISODES_SQL}),
m AS (SELECT i.Date AS month, coalesce(e.phase, 'neutral') AS phase
      FROM ({INGEST_CLIMATE_INDEX_SQL}) i LEFT JOIN e ON i.Date BETWEEN e.first_month AND e.last_month),
s AS (SELECT RegionHidrologica, phase, count(*) AS storage_rows,
             sum(VolumenUtilDiarioEnergia) FILTER (CapacidadUtilEnergia IS NOT NULL)
               / nullif(sum(CapacidadUtilEnergia) FILTER (VolumenUtilDiarioEnergia IS NOT NULL), 0) AS fill,
             count(*) FILTER (VertimientosEnergia > 0) / nullif(count(VertimientosEnergia), 0) AS spill_share
      FROM ({STORAGE_CURRENT_UPSERT_SQL}) JOIN m ON date_trunc('month', Fecha) = month
      WHERE RegionHidrologica IS NOT NULL GROUP BY ALL),
i AS (SELECT RegionHidrologica, phase, count(*) AS inflow_rows,
             sum(AportesHidricosEnergia) FILTER (MediaHistoricaEnergia IS NOT NULL)
               / nullif(sum(MediaHistoricaEnergia) FILTER (AportesHidricosEnergia IS NOT NULL), 0) AS inflow_ratio
      FROM ({FILL_INFLOW_GAPS_SQL}) JOIN m ON date_trunc('month', Fecha) = month
      WHERE RegionHidrologica IS NOT NULL GROUP BY ALL)
SELECT RegionHidrologica, phase, coalesce(storage_rows, 0) AS storage_rows, fill, spill_share,
       coalesce(inflow_rows, 0) AS inflow_rows, inflow_ratio
FROM s FULL JOIN i USING (RegionHidrologica, phase)
"""
