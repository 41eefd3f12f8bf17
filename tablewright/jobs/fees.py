"""Audits billed fees against the rate cards that were valid when a line last changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.jobs.common import rate_card_files, shipments
from tablewright.jobs.rate_cards import load_rate_cards
from tablewright.jobs.shipments import current_lines
from tablewright.plans.warehouse import Warehouse

#: A rate and a line must agree in these columns.
LANE = ["depot_code", "carrier", "service_level", "currency"]
#: What the audit needs to know of a line.
AUDITED = ["batch_id", "shipment_id", "line_no", "fee", *LANE, "weight_kg", "updated_at"]
#: Weights of 2**TOP_BIN kg and more share a bin.
TOP_BIN = 20


def weight_bin(weight: Column) -> Column:
    """Bins that double in width: below 1 kg, 1 to 3, 3 to 7 and so on; never falls as the weight grows."""
    below = F.floor(F.log2(F.greatest(weight, F.lit(0.0)) + 1))
    return F.when(weight >= 2.0**TOP_BIN, TOP_BIN).when(weight.isNotNull(), below).cast("int")


def month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def binned_rates(rates: DataFrame, last_day) -> DataFrame:
    """One row per rate for every weight bin and month in which it can apply, up to ``last_day``.

    A rate ends when the next one of the same lane and weight band begins, so a line meets one rate
    per band that holds its weight, however long the price history is.
    """
    band = [*LANE, "weight_from_kg", "weight_to_kg"]
    usable = rates.filter(F.col("price").isNotNull() & F.col("valid_from").isNotNull() & F.col("weight_from_kg").isNotNull())
    cheapest = usable.groupBy(*band, "valid_from").agg(F.min("price").alias("price"))
    until = F.lead("valid_from").over(Window.partitionBy(*band).orderBy("valid_from"))
    last_bin = F.coalesce(weight_bin(F.col("weight_to_kg")), F.lit(TOP_BIN))
    last_month = month(F.least(F.coalesce("valid_until", F.lit(last_day)), F.lit(last_day)))
    return (cheapest.withColumn("valid_until", until)
            .filter((F.col("valid_from") <= F.lit(last_day))
                    & (F.col("weight_to_kg").isNull() | (F.col("weight_from_kg") < F.col("weight_to_kg"))))
            .withColumn("weight_bin", F.explode(F.sequence(weight_bin(F.col("weight_from_kg")), last_bin)))
            .withColumn("month", F.explode(F.sequence(month(F.col("valid_from")), last_month))))


def fee_audit(lines: DataFrame, rates: DataFrame, dated: DataFrame | None = None) -> DataFrame:
    """Fee, list price and their difference for every distinct line.

    The list price is the one valid from the latest date, the lowest if several are. Lines and rates
    meet by lane, weight bin and month; further rates for a line go in one aggregate. Lines that differ
    only in other columns, such as long notes, travel as one row with their number. ``dated`` may name
    rows that include the lines and are cheaper to read for their last day.
    """
    last_day = (lines if dated is None else dated).agg(F.to_date(F.max("updated_at"))).first()[0]
    rates = binned_rates(rates, last_day).alias("r")
    day = F.to_date("l.updated_at")
    applies = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in LANE]
    applies += [weight_bin(F.col("l.weight_kg")) == F.col("r.weight_bin"), month(day) == F.col("r.month"),
                F.col("r.weight_from_kg") <= F.col("l.weight_kg"),
                F.col("r.weight_to_kg").isNull() | (F.col("l.weight_kg") < F.col("r.weight_to_kg")),
                F.col("r.valid_from") <= day, F.col("r.valid_until").isNull() | (day < F.col("r.valid_until"))]
    audited = lines.distinct().groupBy(*[c for c in lines.columns if c in AUDITED]).agg(F.count(F.lit(1)).cast("int").alias("alike"))
    rated = audited.alias("l").join(rates, applies, "left").select("l.*", F.struct("r.valid_from", -F.col("r.price")).alias("rate"))
    best = rated.groupBy(*audited.columns).agg((-F.max("rate").getField("col2")).cast("decimal(12,2)").alias("list_price"))
    return best.withColumn("place", F.explode(F.sequence(F.lit(1), "alike"))).select(
        "shipment_id", "line_no", "fee", "list_price", (F.col("fee") - F.col("list_price")).alias("fee_difference"))


def shipment_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fee of every current shipment line beside its price in the loaded rate cards."""
    rates = load_rate_cards(Warehouse.for_run(spark, "fee_audit"), rate_card_files(spark, data_dir))
    source = shipments(spark, data_dir)
    return fee_audit(current_lines(source), rates, dated=source)
