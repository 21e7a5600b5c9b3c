"""Incremental aggregates over sale deliveries with duplicates, out-of-order data and corrections.

A streaming aggregate can only add, but a correction must also retract the sale's previous
contribution, possibly from another day. Deliveries are therefore appended to a ledger, and each
micro-batch adjusts the totals by the difference between the new and previous aggregates of its
sales. The totals record the ledger version they reflect, so a micro-batch replayed after a restart
is not double-counted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import DELIVERY_SCHEMA
from tillhouse.functions.money import coalesce_money_total
from tillhouse.functions.times import utc_date, utc_hour
from tillhouse.operators.models import join_sale_headers
from tillhouse.operators.rows import (
    adjust_totals,
    get_latest_per_key,
    enable_skew_join,
    union_all,
)
from tillhouse.operators.sales import merge_deliveries
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table
from tillhouse.streaming.micro_batches import MicroBatch, for_each_batch


@dataclass(frozen=True)
class IncrementalAggregate:
    """A data mart maintained incrementally from the delivery feed.

    ``distill`` deduplicates deliveries and selects the columns to store in the ledger.
    ``add_up`` aggregates those into sums and counts per ``period``; each sale must contribute
    independently of the others. ``present`` derives the mart's output columns from the aggregates.
    """

    name: str
    period: str
    distill: Callable[[DataFrame], DataFrame]
    add_up: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame]

    def keep_current(self, feed: DataFrame, lake: Lakehouse) -> DataStreamWriter:
        ledger, totals = self._tables(lake)

        def process_batch(batch: MicroBatch) -> None:
            existing_deliveries = ledger.read_near(batch.rows, "delivery_no")
            ledger.append(
                self.distill(batch.rows).join(
                    existing_deliveries, "delivery_no", "left_anti"
                )
            )
            self._catch_up(totals, ledger)

        return for_each_batch(feed, lake, self.name, process_batch)

    def read(self, lake: Lakehouse) -> DataFrame:
        _, totals = self._tables(lake)
        return self.present(totals.read())

    def _catch_up(self, totals: Table, ledger: Table) -> None:
        applied_version = totals.marks().get("ledger_version", 0)
        latest_version = ledger.version()
        new_deliveries = ledger.written_between(applied_version, latest_version)
        affected_ids = enable_skew_join(new_deliveries.select("id").distinct())
        prior_deliveries = ledger.read_near(new_deliveries, "id", applied_version).join(
            affected_ids, "id", "left_semi"
        )
        new_totals = self.add_up(prior_deliveries.unionByName(new_deliveries))
        prior_totals = self.add_up(prior_deliveries)
        adjusted_totals = adjust_totals(
            totals.read(), self.period, add=new_totals, retract=prior_totals
        )
        totals.replace(adjusted_totals, marks={"ledger_version": latest_version})

    def _tables(self, lake: Lakehouse) -> tuple[Table, Table]:
        empty_ledger_df = self.distill(
            create_local_dataframe(lake.spark, [], DELIVERY_SCHEMA)
        )
        ledger = lake.table("meta", f"{self.name}_ledger", empty_ledger_df.schema)
        return ledger, lake.table(
            "gold", self.name, self.add_up(empty_ledger_df).schema
        )


def _get_latest_per_line_count(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per sale and line count, as it supersedes the earlier ones."""
    keyed_deliveries = deliveries.filter(col("id").isNotNull()).select(
        "delivery_no", "id", "datetime", "items", array_size("items").alias("length")
    )
    return get_latest_per_key(keyed_deliveries, ["id", "length"], ["delivery_no"]).drop(
        "length"
    )


def _aggregate_daily_lines(deliveries: DataFrame) -> DataFrame:
    return (
        join_sale_headers(*merge_deliveries(deliveries))
        .groupBy(utc_date("datetime").alias("sale_date"))
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").cast("decimal(20,0)").alias("units_sum"),
            count("quantity").alias("units_count"),
            F.sum("amount").alias("revenue_sum"),
            count("amount").alias("revenue_count"),
        )
    )


def _compute_daily_kpis(sums: DataFrame) -> DataFrame:
    return sums.select(
        "sale_date",
        "line_count",
        when(col("units_count") > 0, col("units_sum")).alias("total_units"),
        when(col("revenue_count") > 0, col("revenue_sum")).alias("total_revenue"),
    )


def _deduplicate_arrivals(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        "delivery_no", "received_at", "id", "total_amount"
    ).distinct()


def _aggregate_hourly_deliveries(deliveries: DataFrame) -> DataFrame:
    arrivals = deliveries.select(
        utc_hour("received_at").alias("hour_start"),
        "id",
        "total_amount",
        (-col("delivery_no")).alias("earliness"),
    )
    first_arrivals = get_latest_per_key(
        arrivals.filter(col("id").isNotNull()), ["id"], ["earliness"]
    )
    events = [
        arrivals.select("hour_start", col("id").isNotNull().alias("has_id")),
        first_arrivals.select("hour_start", lit(True).alias("is_new"), "total_amount"),
    ]
    return (
        union_all(events)
        .groupBy("hour_start")
        .agg(
            count("is_new").alias("new_sales"),
            count_if(col("has_id")).alias("keyed_sales"),
            count_if(~col("has_id")).alias("keyless_sales"),
            F.sum("total_amount").alias("new_amount"),
        )
    )


def _compute_hourly_counts(sums: DataFrame) -> DataFrame:
    return sums.select(
        "hour_start",
        "new_sales",
        (col("keyed_sales") - col("new_sales")).alias("resent_sales"),
        "keyless_sales",
        coalesce_money_total("new_amount").alias("new_amount"),
    )


CALENDAR_KPIS = IncrementalAggregate(
    "live_calendar_kpis",
    "sale_date",
    _get_latest_per_line_count,
    _aggregate_daily_lines,
    _compute_daily_kpis,
)
HOURLY_ARRIVALS = IncrementalAggregate(
    "hourly_arrivals",
    "hour_start",
    _deduplicate_arrivals,
    _aggregate_hourly_deliveries,
    _compute_hourly_counts,
)
