"""Batch reports on customer accounts: directory, balances and reward eligibility."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import (
    in_time_range,
    month_start,
    overdue_days,
    timestamp_literal,
)
from starwright.functions.text import concat_with_separator
from starwright.operators.joins import union_all
from starwright.operators.ranking import top_k
from starwright.operators.skew import Link, join_chain
from starwright.plans.rentals.money import MONEY_TYPE, widen_for_sum, total

LATE_FEE_PER_DAY = Decimal("1.00")
# Rewards are based on the calendar month this many months before the report date.
REWARD_DELAY_MONTHS = 3


def build_customer_directory(renters: DataFrame) -> DataFrame:
    """List each customer with their full name, address and a note if the account is active."""
    return renters.select(
        "customer_id",
        concat_with_separator("first_name", " ", "last_name").alias("name"),
        "address",
        "postal_code",
        "phone",
        "city",
        "country",
        F.when(F.col("activebool"), "active").otherwise("").alias("notes"),
        "store_id",
    )


def top_districts(renters: DataFrame, k: int) -> DataFrame:
    """Return the top `k` districts by customer count."""
    return top_k(
        renters.groupBy("district").agg(F.count("*").alias("customers")), "customers", k
    )


def with_rate_and_days_late(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame
) -> DataFrame:
    """Return rentals with `rental_rate` and `days_late`, dropping those with no matching film."""
    inventory_link = Link.to(inventory, "inventory_id", "film_id")
    film_link = Link.to(films, "film_id", "rental_rate", "rental_duration")
    days_late = overdue_days("rental_date", "return_date", "rental_duration").alias(
        "days_late"
    )
    return join_chain(rentals, inventory_link, film_link).select(
        "rental_id", "customer_id", "film_id", "rental_date", "rental_rate", days_late
    )


def calculate_balances(
    renters: DataFrame, priced_rentals: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Calculate each customer's balance at `as_of`: rental fees plus late fees minus payments.

    A rental that started by `as_of` incurs its full late fee, even if it was returned after that
    time. Unreturned rentals have no late fee yet.
    """
    cutoff = timestamp_literal(as_of)
    charges = priced_rentals.filter(F.col("rental_date") <= cutoff).select(
        "customer_id", widen_for_sum("rental_rate").alias("fee"), "days_late"
    )
    payments_to_date = payments.filter(F.col("payment_date") <= cutoff).select(
        "customer_id", widen_for_sum("amount").alias("amount")
    )
    totals = (
        union_all([charges, payments_to_date])
        .groupBy("customer_id")
        .agg(
            total("fee").alias("rental_fees"),
            (F.sum("days_late") * LATE_FEE_PER_DAY).alias("late_fees"),
            total("amount").alias("paid"),
        )
    )
    amount_columns = ("rental_fees", "late_fees", "paid")
    accounts = renters.join(totals, "customer_id", "left").select(
        "customer_id",
        *(F.zeroifnull(name).cast(MONEY_TYPE).alias(name) for name in amount_columns)
    )
    return accounts.withColumn(
        "balance", F.expr("rental_fees + late_fees - paid").cast(MONEY_TYPE)
    )


def find_reward_customers(
    payments: DataFrame,
    renters: DataFrame,
    report_date: date,
    min_purchases: int,
    min_amount: Decimal,
) -> DataFrame:
    """Find customers strictly above both thresholds in the third month before `report_date`."""
    if min_purchases == 0 or min_amount == 0:
        raise ValueError("A threshold of zero would reward every paying customer.")
    start = month_start(report_date, -REWARD_DELAY_MONTHS)
    spending = (
        payments.filter(in_time_range("payment_date", start, month_start(start, 1)))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchases"),
            total(widen_for_sum("amount")).alias("total_amount"),
        )
        .filter(
            (F.col("purchases") > min_purchases) & (F.col("total_amount") > min_amount)
        )
    )
    customers = renters.select(
        "customer_id", "store_id", "first_name", "last_name", "email"
    )
    return customers.join(spending, "customer_id")
