"""Demand and repeat purchase forecasts, trained only on sales before a ``cutoff``."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    date_add,
    explode,
    expm1,
    lit,
    log1p,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from tillhouse.functions.times import SECONDS_PER_DAY, timestamp_literal, utc_date
from tillhouse.sources.scratch import materialize

_HALF_LIVES_IN_WEEKS = (2, 4, 8, 16, 32)
# Floating-point summation order varies between runs; results are reproducible at this precision.
_DECIMAL_PLACES = 6


def weekly_demand(
    sales_lines: DataFrame, cutoff: datetime, weeks: int = 4
) -> DataFrame:
    """Forecast weekly units per SKU for ``weeks`` weeks starting at ``cutoff``.

    The forecast is an exponentially weighted mean of ``ln(1 + weekly units)`` since the SKU's first
    sale, so it is robust to one-off bulk orders. The half-life is chosen by backtesting on the last
    ``weeks`` weeks. Weeks without sales contribute 0 to every sum, so no gap filling is needed.
    """
    age = col("weeks_ago")
    log_units = col("log_units")
    weekly = (
        _get_sales_before_cutoff(sales_lines, cutoff)
        .filter((col("quantity") > 0) & col("product_sku").isNotNull())
        .groupBy("product_sku", ceil(col("days_ago") / 7).alias("weeks_ago"))
        .agg(log1p(F.sum("quantity")).alias("log_units"))
    )

    def ewma(half_life: int, holdout: int) -> Column:
        decay = 0.5 ** (1 / half_life)
        weighted_sum = F.sum(
            when(age > holdout, log_units * F.pow(decay, age - holdout - 1))
        )
        total_weight = (1 - F.pow(decay, F.max(age) - holdout)) / (1 - decay)
        return try_divide(weighted_sum, total_weight)

    actual = F.sum(when(age <= weeks, log_units).otherwise(0)) / weeks
    levels = materialize(
        weekly.groupBy("product_sku").agg(
            *[ewma(h, 0).alias(f"level_{h}") for h in _HALF_LIVES_IN_WEEKS],
            *[
                ((ewma(h, weeks) - actual) ** 2).alias(f"error_{h}")
                for h in _HALF_LIVES_IN_WEEKS
            ],
        )
    )
    errors = levels.agg(
        *[zeroifnull(avg(f"error_{h}")) for h in _HALF_LIVES_IN_WEEKS]
    ).first()
    _, best_half_life = min(zip(errors, _HALF_LIVES_IN_WEEKS))
    week_starts = [
        date_add(utc_date(timestamp_literal(cutoff)), 7 * week) for week in range(weeks)
    ]
    return levels.select(
        "product_sku",
        explode(array(*week_starts)).alias("week_start"),
        F.round(expm1(f"level_{best_half_life}"), _DECIMAL_PLACES).alias(
            "forecast_units"
        ),
    )


def repeat_purchase(headers: DataFrame, cutoff: datetime, days: int = 90) -> DataFrame:
    """Predict each existing customer's probability of buying within ``days`` after ``cutoff``.

    A logistic regression is trained on features as of ``days`` days before the cutoff, so its
    labels are fully observed by the cutoff.
    """
    sales = _get_sales_before_cutoff(headers, cutoff).filter(
        col("customer_id").isNotNull()
    )
    age = col("days_ago")
    customers = materialize(
        sales.groupBy("customer_id").agg(
            count("*").alias("past_sales"),
            utc_date(F.max("datetime")).alias("last_sale_date"),
            _build_purchase_features(age).alias("habits_now"),
            _build_purchase_features(when(age > days, age - days)).alias("habits_then"),
            (F.min(age) <= days).cast("double").alias("label"),
        )
    )
    train_df = customers.filter(col("habits_then").isNotNull())
    total_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    scored = customers
    raw_probability = lit((positive_count + 1) / (total_count + 2))
    # Training requires both classes; otherwise fall back to the Laplace-smoothed base rate.
    if 0 < positive_count < total_count:
        regression = LogisticRegression(regParam=0.005, tol=1e-4)
        model = regression.fit(
            train_df.withColumn("features", array_to_vector("habits_then"))
        )
        scored = model.transform(
            customers.withColumn("features", array_to_vector("habits_now"))
        )
        raw_probability = vector_to_array(col("probability"))[1]
    probability = F.round(raw_probability, _DECIMAL_PLACES).alias("probability")
    return scored.select("customer_id", "past_sales", "last_sale_date", probability)


def _build_purchase_features(age_days: Column) -> Column:
    """Build a feature array from the ages of a customer's sales, or null if there are none."""
    recency = F.min(age_days)
    tenure = F.max(age_days)
    frequency = count(age_days)
    missed_purchases = recency * frequency / (tenure - recency + 30)
    recent_counts = [count_if(age_days <= days) for days in (30, 90, 180)]
    features = [recency, tenure, frequency, missed_purchases, *recent_counts]
    return when(frequency > 0, array(*[log1p(feature) for feature in features]))


def _get_sales_before_cutoff(sales: DataFrame, cutoff: datetime) -> DataFrame:
    age_seconds = unix_seconds(timestamp_literal(cutoff)) - unix_seconds("datetime")
    past_sales = sales.filter(col("datetime") < timestamp_literal(cutoff))
    return past_sales.withColumn("days_ago", age_seconds / SECONDS_PER_DAY)
