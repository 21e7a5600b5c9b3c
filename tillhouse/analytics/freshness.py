"""Data freshness metrics: ingestion lag and late-arriving sales."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds, when

from tillhouse.datasets import INGESTION_TS
from tillhouse.functions.times import SECONDS_PER_DAY, utc_date
from tillhouse.operators.ordered import exact_percentiles

_LAG_QUANTILES = {
    "median_lag": Fraction(1, 2),
    "p99_lag": Fraction(99, 100),
    "max_lag": Fraction(1),
}


def late_arrivals(
    headers: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Report late sales, restated days and exact lag percentiles (in seconds) per load date."""
    lags = headers.dropna(subset=["datetime", INGESTION_TS]).select(
        utc_date(INGESTION_TS).alias("load_date"),
        utc_date("datetime").alias("sale_date"),
        (unix_seconds(INGESTION_TS) - unix_seconds("datetime")).alias("lag"),
    )
    restated_day = when(col("lag") > late_after_seconds, col("sale_date"))
    late_count = when(col("restated_day").isNotNull(), col("count")).otherwise(0)
    counts = (
        lags.groupBy("load_date", restated_day.alias("restated_day"))
        .count()
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("sale_count"),
            F.sum(late_count).alias("late_sales"),
            count("restated_day").alias("days_restated"),
        )
    )
    return counts.join(
        exact_percentiles(lags, ["load_date"], "lag", _LAG_QUANTILES), "load_date"
    )
