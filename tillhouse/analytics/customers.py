"""Customer analytics: RFM scores, cohort retention, segmentation and identity resolution."""

from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    explode,
    lit,
    ln,
    log1p,
    month,
    stddev_pop,
    struct,
    unix_date,
    year,
)

from tillhouse.functions.contacts import normalize_email, normalize_phone
from tillhouse.functions.money import coalesce_money_total
from tillhouse.functions.times import utc_date, utc_month
from tillhouse.operators.components import connected_components
from tillhouse.operators.ordered import exact_percentiles
from tillhouse.operators.rows import enable_skew_join, union_labelled
from tillhouse.sources.scratch import materialize

_QUINTILES = {f"fifth_{step}": Fraction(step, 5) for step in range(1, 5)}
_K_MEANS_INITIALIZATIONS = 20


def compute_rfm_scores(
    lines: DataFrame, headers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Score each known customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is the value's quintile among all buyers, and ties get the same score. Customers with
    no purchases get null scores. Using four exact thresholds per metric avoids a global ranking.
    """
    customer_ids = customers.select("customer_id")
    sale_totals = lines.groupBy(F.col("sale_id").alias("id")).agg(
        F.sum("amount").alias("amount")
    )
    buyers = materialize(
        headers.dropna(subset=["customer_id", "datetime"])
        .join(sale_totals, "id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("sale_count"),
            utc_date(F.max("datetime")).alias("last_sale_date"),
            coalesce_money_total(F.sum("amount")).alias("revenue"),
        )
        .join(customer_ids, "customer_id", "left_semi")
    )
    metrics = {
        "recency_score": unix_date("last_sale_date"),
        "frequency_score": F.col("sale_count"),
        "monetary_score": F.col("revenue"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    quintiles = exact_percentiles(metric_values, ["score"], "value", _QUINTILES)
    thresholds = {name: bounds for name, *bounds in quintiles.collect()}
    scores = {
        name: sum(
            ((value > bound).cast("int") for bound in thresholds.get(name, ())), lit(1)
        )
        for name, value in metrics.items()
    }
    scored = customer_ids.join(buyers.withColumns(scores), "customer_id", "left")
    return scored.fillna(0, "sale_count").withColumn(
        "revenue", coalesce_money_total("revenue")
    )


def cohort_retention(headers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    # One row per customer and month, so the number of months bounds each window partition below.
    monthly_activity = (
        headers.dropna(subset=["customer_id", "datetime"])
        .select("customer_id", utc_month("datetime").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )

    def to_month_index(date_col: str) -> Column:
        return year(date_col) * 12 + month(date_col)

    month_offset = (to_month_index("month") - to_month_index("cohort_month")).alias(
        "month_offset"
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", month_offset)
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def segments(lines: DataFrame, headers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyers by k-means on standardized logs of frequency, spend and basket size."""
    sale_totals = (
        lines.filter(F.col("amount") > 0)
        .groupBy(F.col("sale_id").alias("id"))
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    buyers = materialize(
        headers.filter(F.col("customer_id").isNotNull())
        .join(sale_totals, "id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("sale_count"),
            F.sum("lines").alias("line_count"),
            coalesce_money_total(F.sum("amount")).alias("revenue"),
        )
    )
    profiles = buyers.groupBy("sale_count", "line_count", "revenue").count()
    k = profiles.limit(num_segments).count()
    if k < 2:
        return buyers.withColumn("segment", lit(0))

    basket_size = F.col("line_count") / F.col("sale_count")
    features = _standardize_features(
        buyers, [ln("sale_count"), log1p("revenue"), ln(basket_size)]
    )
    # Initializing from distinct points rarely leaves a cluster empty; if it does, try a new seed.
    for seed in range(_K_MEANS_INITIALIZATIONS):
        k_means = KMeans(k=k, initMode="random", seed=seed, weightCol="count", tol=0.01)
        model = k_means.setPredictionCol("segment").fit(
            profiles.withColumn("features", features)
        )
        if all(model.summary.clusterSizes):
            break
    return model.transform(buyers.withColumn("features", features)).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    stats = df.agg(*[struct(avg(col), stddev_pop(col)) for col in features]).first()
    scaled = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(features, stats)
    ]
    return array_to_vector(array(*scaled))


def identity_clusters(customers: DataFrame, max_accounts: int = 20) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email or phone number.

    A contact shared by more than ``max_accounts`` accounts is ignored as a placeholder. Each
    account is linked only to the lowest customer ID with that contact, which yields the same
    connected components as linking every pair.
    """

    def extract_contacts(column: str, normalized: Column) -> DataFrame:
        raw_contacts = customers.select("customer_id", explode(column).alias("contact"))
        return raw_contacts.withColumn("contact", normalized).filter(
            F.col("contact") != ""
        )

    contacts_by_kind = {
        "email": extract_contacts("emails", normalize_email(F.col("contact"))),
        "phone": extract_contacts("phone_numbers", normalize_phone(F.col("contact"))),
    }
    contacts = union_labelled("kind", contacts_by_kind).distinct()
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(F.col("holders").between(2, max_accounts))
    )
    edges = contacts.join(
        enable_skew_join(shared_contacts), ["kind", "contact"]
    ).select("first_holder", "customer_id")
    members = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "customer_id"
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = members.join(enable_skew_join(clusters), "component")
    return customers.join(clustered, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
