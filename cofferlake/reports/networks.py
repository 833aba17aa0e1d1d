"""Reports on how customers and accounts are connected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cofferlake.operators.graph import connected_components, nearest_sources
from cofferlake.operators.joins import join_skewed
from cofferlake.storage import materialize

# The `tran_particular` values that identify outgoing transfers to another account.
OUTGOING_TRANSFERS = ("Fund Transfer - Outward", "Mobile Banking Transfer")


def assign_contact_groups(customers: DataFrame) -> DataFrame:
    """Group customers into connected components, linked directly or transitively by a valid phone or email.

    The group ID is the component's minimum `cust_id`. Customers sharing a contact are linked to its minimum
    `cust_id` rather than pairwise, so a shared office phone adds only one edge per customer.
    """
    customer_contacts = materialize(
        customers.selectExpr(
            "cust_id",
            "IF(is_valid_phone, phone_number, NULL) AS phone",
            "IF(is_valid_email, email, NULL) AS email",
        )
    )
    # A valid email contains an @ and a valid phone does not, so they can share a column without collisions.
    contacts = customer_contacts.selectExpr(
        "cust_id AS src", "explode(array(phone, email)) AS contact"
    ).dropna()
    contact_stats = contacts.groupBy("contact").agg(
        F.min("src").alias("dst"), count("*").alias("holders")
    )
    shared_contacts = contact_stats.where("holders > 1")
    members = connected_components(join_skewed(contacts, shared_contacts, ["contact"]))
    with_group_size = join_skewed(
        members, members.groupBy("component").count(), ["component"]
    )
    return customer_contacts.join(
        with_group_size.withColumnRenamed("node", "cust_id"), "cust_id", "left"
    ).selectExpr(
        "cust_id",
        "coalesce(component, cust_id) AS group_id",
        "coalesce(count, 1) AS group_size",
    )


def build_transfer_edges(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build payer-to-payee `(src, dst)` edges from outgoing transfers whose remarks reference a known account."""
    outgoing = transactions.where(
        col("tran_particular").isin(*OUTGOING_TRANSFERS)
    ).where("tran_remarks LIKE 'to %'")
    edges = materialize(
        outgoing.selectExpr(
            "account_id AS src", "upper(split_part(tran_remarks, ' ', 2)) AS dst"
        )
    )
    return join_skewed(
        edges, accounts.selectExpr("account_id AS dst"), ["dst"], "left_semi"
    )


def trace_transfers_from_lien_accounts(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return accounts under lien and those reachable from them by transfers, each with its nearest lien account."""
    lien_accounts = accounts.where("lien_amt > 0").selectExpr("account_id AS node")
    reachable_accounts = nearest_sources(
        build_transfer_edges(transactions, accounts), lien_accounts
    )
    return reachable_accounts.selectExpr(
        "node AS account_id", "hops", "source AS source_account_id"
    )
