"""Customer account reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import contains_text, starts_with_text
from tallyhouse.operators.reshape import unpivot_as_text
from tallyhouse.operators.series import date_series
from tallyhouse.registry import job
from tallyhouse.sources.tables import load

ADDRESS_LINES = (
    "delivery_address_line1",
    "delivery_address_line2",
    "postal_address_line1",
    "postal_address_line2",
)
ACCOUNT_CYCLES = {"day": 90, "month": 1, "year": 1}


@job
def customer_addresses(
    spark: SparkSession,
    data_dir: str,
    chain: str = "Zorbelquin Games",
    anywhere: bool = False,
) -> DataFrame:
    """Unpivot the address lines of customers whose name starts with ``chain``, or contains it if ``anywhere``."""
    name_predicate = contains_text if anywhere else starts_with_text
    customers_df = load(spark, data_dir, "customer_accounts").filter(
        name_predicate("customer_name", chain)
    )
    return unpivot_as_text(
        customers_df,
        ["customer_id", "customer_name"],
        ADDRESS_LINES,
        "address_kind",
        "address_line",
    )


def country_codes(countries_df: DataFrame) -> DataFrame:
    """Unpivot ``iso_alpha3_code`` and ``iso_numeric_code`` into one string column, for lookups by either code."""
    code_cols = ["iso_alpha3_code", "iso_numeric_code"]
    return unpivot_as_text(
        countries_df, ["country_id", "country_name"], code_cols, "code_kind", "code"
    )


@job
def account_date_series(
    spark: SparkSession, data_dir: str, before: date = date(2017, 1, 1)
) -> DataFrame:
    """Generate 90-day, monthly and yearly date series from each account's opening date until ``before``."""
    cycle_map = F.create_map(
        *[F.lit(value) for cycle in ACCOUNT_CYCLES.items() for value in cycle]
    )
    account_cycles_df = (
        load(spark, data_dir, "customer_accounts")
        .filter(F.col("account_opened_date").isNotNull())
        .select(
            "customer_id",
            "account_opened_date",
            F.explode(cycle_map).alias("date_part", "increment"),
        )
    )
    series_df = date_series(
        account_cycles_df,
        "account_opened_date",
        F.lit(before),
        F.col("date_part"),
        F.col("increment"),
    )
    return series_df.select("customer_id", "date_part", "step_no", "series_date")


@job
def top_payers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the distinct customers with the ``n`` largest transactions in the payment ledger.

    Ties are broken by the lower transaction key. A transaction with no matching customer counts toward ``n`` but
    produces no row.
    """
    amount = F.when(~F.isnan("o_totalprice"), F.col("o_totalprice"))
    top_transactions_df = (
        load(spark, data_dir, "orders").orderBy(amount.desc(), "o_orderkey").limit(n)
    )
    customers_df = load(spark, data_dir, "customer").toDF(
        "customer_id", "customer_name"
    )
    return customers_df.join(
        top_transactions_df, F.col("customer_id") == F.col("o_custkey"), "left_semi"
    )
