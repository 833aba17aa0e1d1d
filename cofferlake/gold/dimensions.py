"""Gold dimension tables, each a projection of its Silver model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.functions.columns import label
from cofferlake.functions.text import mask_card_number
from cofferlake.rules import PRODUCT_CATEGORIES, Rules

# SQL predicate matching deposit products and rows joined to them.
IS_DEPOSIT = "product_group IN ('CASA', 'TERM_DEPOSIT')"


def build_customer_dimension(customers_df: DataFrame) -> DataFrame:
    """Build the customer dimension, dropping parents' names because analysts do not need them."""
    return customers_df.drop("father_name", "mother_name")


def build_product_dimension(products_df: DataFrame, rules: Rules) -> DataFrame:
    """Build the product dimension, adding the reporting category and the group used to aggregate balances."""
    return products_df.withColumns(
        {
            "product_category": label("schm_type", PRODUCT_CATEGORIES, "Other"),
            "product_group": label("schm_type", rules.product_groups, "OTHER"),
        }
    )


def build_account_dimension(accounts_df: DataFrame) -> DataFrame:
    """Build the account dimension with descriptive attributes and an ACTIVE or CLOSED status."""
    return accounts_df.selectExpr(
        "account_id",
        "cust_id",
        "branch_id",
        "product_id",
        "schm_type",
        "schm_code",
        "acct_crncy_code",
        "acct_cls_flg",
        "IF(is_closed, 'CLOSED', 'ACTIVE') AS account_status",
    )


def build_card_dimension(cards_df: DataFrame) -> DataFrame:
    """Build the card dimension with a masked display number. The key is the unmasked number, so restrict access."""
    return cards_df.select(
        "card_number",
        mask_card_number("card_number").alias("masked_card_number"),
        "account_id",
        "cust_id",
        "card_type",
        "card_expiry_date",
        "is_expired",
        expr("IF(is_expired, 'EXPIRED', 'VALID') AS card_status"),
    )
