"""Source table definitions: columns, types, keys, defaults and check constraints.

Only types are enforced on read. Raw rows can violate the other constraints; `quality.raw` reports these violations.
"""

from dataclasses import dataclass

from cofferlake.functions.money import MONEY_TYPE
from cofferlake.rules import CARD_TYPES, REPORTING_CURRENCY

TIMESTAMP_TYPE = "timestamp_ntz"

# Arrival timestamp column that the landing zone adds to accounts and transactions.
LANDED_AT = "landed_at"

# Sentinel for columns that default to the load timestamp.
LOAD_TIME = object()

# Supported account currencies.
CURRENCIES = ("NPR", "USD", "AUD", "EUR", "GBP", "INR", "SGD", "AED", "JPY", "CAD")


@dataclass(frozen=True)
class Field:
    """A source column definition.

    Attributes:
        length: Maximum length in characters.
        refers_to: The referenced table, if the column is a foreign key.
        default: Value used when the column is missing from a file.
        check: SQL check constraint on the row, which must not evaluate to false.
    """

    name: str
    type: str = "string"
    length: int | None = None
    required: bool = False
    unique: bool = False
    refers_to: str | None = None
    default: object = None
    check: str | None = None


@dataclass(frozen=True)
class RawTable:
    """A source table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        """The name of the key column."""
        return self.fields[0].name

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def delivered_fields(self) -> tuple[Field, ...]:
        """The fields sent by the source system, excluding `landed_at`."""
        return tuple(field for field in self.fields if field.name != LANDED_AT)


def _key_field(name: str, length: int) -> Field:
    return Field(name, length=length, required=True, unique=True)


CUSTOMER = RawTable(
    "bank_customer",
    (
        _key_field("cust_id", 10),
        Field("name", length=100, required=True),
        Field("address"),
        Field("phone_number", length=20),
        Field("postal_code", length=10),
        Field("country", length=50),
        Field("email", length=100, unique=True),
        Field("father_name", length=100),
        Field("mother_name", length=100),
        Field("occupation", length=80),
        Field("education", length=50),
        Field("nationality", length=50),
    ),
)

BRANCH = RawTable(
    "bank_branch",
    (
        _key_field("branch_id", 10),
        Field("province", length=50),
        Field("cluster_name", length=50),
        Field("city_name", length=50),
        Field("branch_name", length=100),
    ),
)

PRODUCT = RawTable(
    "bank_product",
    (
        _key_field("product_id", 10),
        Field("schm_type", length=5),
        Field("schm_code", length=10),
        Field("product_desc", length=100),
    ),
)

ACCOUNT = RawTable(
    "bank_account",
    (
        _key_field("account_id", 10),
        Field("customer_id", length=10, required=True, refers_to=CUSTOMER.name),
        Field("branch_id", length=10, required=True, refers_to=BRANCH.name),
        Field(
            "account_balance",
            MONEY_TYPE,
            default=0,
            check="account_balance >= 0 OR schm_type = 'LD'",
        ),
        Field("lien_amt", MONEY_TYPE, default=0, check="lien_amt >= 0"),
        Field(
            "acct_cls_flg", length=1, default="N", check="acct_cls_flg IN ('Y', 'N')"
        ),
        Field("product_id", length=10, refers_to=PRODUCT.name),
        Field("schm_type", length=5),
        Field("schm_code", length=10),
        Field(
            "acct_crncy_code",
            length=5,
            default=REPORTING_CURRENCY,
            check=f"acct_crncy_code IN {CURRENCIES}",
        ),
        Field("lchg_time", TIMESTAMP_TYPE, required=True, default=LOAD_TIME),
        Field(LANDED_AT, TIMESTAMP_TYPE),
    ),
)

CARD = RawTable(
    "bank_card",
    (
        _key_field("card_number", 25),
        Field("account_id", length=10, required=True, refers_to=ACCOUNT.name),
        Field("balance", MONEY_TYPE, default=0),
        Field("card_type", length=10, check=f"card_type IN {CARD_TYPES}"),
        Field("closing_balance", MONEY_TYPE),
        Field("card_expiry_date", "date"),
    ),
)

TRANSACTION = RawTable(
    "bank_transaction",
    (
        _key_field("tran_id", 15),
        Field("account_id", length=10, required=True, refers_to=ACCOUNT.name),
        Field("branch_id", length=10, required=True, refers_to=BRANCH.name),
        Field("tran_amount", MONEY_TYPE, required=True, check="tran_amount >= 0"),
        Field("tran_crncy", length=5, default=REPORTING_CURRENCY),
        Field("tran_date", "date", required=True),
        Field("tran_particular", length=100),
        Field("tran_remarks", length=200),
        Field("created_date", TIMESTAMP_TYPE, required=True),
        Field("modified_date", TIMESTAMP_TYPE, required=True),
        Field(LANDED_AT, TIMESTAMP_TYPE),
    ),
)

RATES = RawTable(
    "fx_rates", (Field("currency_code"), Field("rate_to_npr", "decimal(12,6)"))
)

ACCOUNT_LINES = RawTable(
    "account_lines",
    (Field("line_id", "bigint"), Field("file_name"), Field("header"), Field("line")),
)
TRANSACTION_LINES = RawTable(
    "transaction_lines", (Field("line_id", "bigint"), Field("file_name"), Field("line"))
)

# The six banking system tables in dependency order, referenced tables first.
BANK_TABLES = (CUSTOMER, BRANCH, PRODUCT, ACCOUNT, CARD, TRANSACTION)

RAW_TABLES_BY_NAME = {
    table.name: table
    for table in (*BANK_TABLES, RATES, ACCOUNT_LINES, TRANSACTION_LINES)
}
