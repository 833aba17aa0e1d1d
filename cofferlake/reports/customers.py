"""Reports on what customers hold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnull, row_number

from cofferlake.functions.money import TOTAL_AMOUNT_TYPE, total
from cofferlake.gold.dimensions import IS_DEPOSIT
from cofferlake.operators.frames import union_all
from cofferlake.operators.joins import join_lookup


def positions(
    customers: DataFrame,
    balances: DataFrame,
    products: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """One row per customer: open accounts with their deposits and loans, valid cards, and all activity.

    Accounts, cards and transactions are stacked and summed once, rather than joined, so that none
    multiplies another and a customer with millions of rows is reduced before the shuffle.
    """
    groups = products.select("product_id", "product_group")
    holdings = join_lookup(
        balances.where("NOT is_closed"), groups, "product_id", "left"
    ).selectExpr(
        "cust_id",
        "true AS is_account",
        f"IF({IS_DEPOSIT}, balance_npr, NULL) AS deposit",
        "IF(product_group = 'LOAN', abs(balance_npr), NULL) AS loan",
    )
    entries = [
        customers.selectExpr("cust_id", "true AS is_customer"),
        holdings,
        cards.where("card_status = 'VALID'").selectExpr("cust_id", "true AS is_card"),
        transactions.select("cust_id", "tran_date", "signed_amount_npr"),
    ]
    summed = (
        union_all(entries, fill_missing=True)
        .groupBy("cust_id")
        .agg(
            F.max("is_customer").alias("is_customer"),
            count("is_account").alias("open_accounts"),
            total("deposit").alias("deposits_npr"),
            total("loan").alias("loans_npr"),
            count("is_card").alias("valid_cards"),
            count("tran_date").alias("txn_count"),
            total("signed_amount_npr").alias("net_flow_npr"),
            F.max("tran_date").alias("last_tran_date"),
        )
    )
    return summed.where("is_customer").drop("is_customer")


def rank_top_depositors(book: DataFrame, top: int) -> DataFrame:
    """Each branch's `top` customers by their positive open deposits, with their share of the branch's.

    `book` is the balance fact with its product groups. Deposits without a customer count towards
    the branch's total and are not ranked.
    """
    deposits = book.where(f"NOT is_closed AND balance_npr > 0 AND {IS_DEPOSIT}")
    by_customer = deposits.groupBy("branch_id", "cust_id").agg(
        F.sum("balance_npr").cast(TOTAL_AMOUNT_TYPE).alias("deposits_npr")
    )
    by_branch = by_customer.groupBy("branch_id").agg(
        F.sum("deposits_npr").alias("branch_deposits")
    )
    # The unnamed are sorted last instead of being filtered out, so that both uses share one shuffle.
    order = Window.partitionBy("branch_id").orderBy(
        isnull("cust_id"), desc("deposits_npr"), "cust_id"
    )
    leaders = by_customer.withColumn("depositor_rank", row_number().over(order)).where(
        f"depositor_rank <= {top:d}"
    )
    return (
        leaders.where("cust_id IS NOT NULL")
        .join(by_branch, "branch_id")
        .selectExpr(
            "branch_id",
            "depositor_rank",
            "cust_id",
            "deposits_npr",
            "CAST(deposits_npr AS DOUBLE) / CAST(branch_deposits AS DOUBLE) AS branch_share",
        )
    )
