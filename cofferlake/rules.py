"""Central definitions of the bank's business rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

# Target currency for all conversions, and the default for rows with no currency.
REPORTING_CURRENCY = "NPR"

# Card types issued by the bank.
CARD_TYPES = ("DEBIT", "CREDIT")

# Transaction descriptions classified as credits (inflows) and debits (outflows).
CREDIT_DESCRIPTIONS = (
    "Cash Deposit",
    "Cheque Deposit",
    "Fund Transfer - Inward",
    "Remittance Credit",
    "Interest Credit",
    "Salary Credit",
)
DEBIT_DESCRIPTIONS = (
    "Cash Withdrawal",
    "ATM Withdrawal",
    "Cheque Withdrawal",
    "Fund Transfer - Outward",
    "Mobile Banking Transfer",
    "Standing Instruction Debit",
    "Utility Bill Payment",
    "Loan EMI Payment",
    "Service Charge Debit",
    "POS Purchase",
)

# Reporting category and product group for each supported scheme type.
PRODUCT_CATEGORIES = {
    "SA": "Savings",
    "CA": "Current",
    "FD": "Fixed Deposit",
    "RD": "Recurring Deposit",
    "LD": "Loan",
}
PRODUCT_GROUPS = {
    "SA": "CASA",
    "CA": "CASA",
    "FD": "TERM_DEPOSIT",
    "RD": "TERM_DEPOSIT",
    "LD": "LOAN",
}
SCHEME_TYPES = tuple(PRODUCT_CATEGORIES)


@dataclass(frozen=True)
class Rules:
    """Configurable business rules.

    Attributes:
        as_of: Reference date for evaluating card expiry and account dormancy.
        lookback: Maximum expected delay between a transaction's creation and its arrival.
        credit_descriptions: Descriptions that classify a transaction as a credit.
        debit_descriptions: Descriptions that classify a transaction as a debit.
        product_groups: Mapping from scheme type to CASA, TERM_DEPOSIT or LOAN.
    """

    as_of: date = field(default_factory=date.today)
    lookback: timedelta = timedelta(days=3)
    credit_descriptions: tuple[str, ...] = CREDIT_DESCRIPTIONS
    debit_descriptions: tuple[str, ...] = DEBIT_DESCRIPTIONS
    product_groups: Mapping[str, str] = field(default_factory=PRODUCT_GROUPS.copy)
