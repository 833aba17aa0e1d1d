"""Raw test data builders for a small bank. All names, phone numbers, emails and card numbers are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cofferlake.sources.declarations import (
    ACCOUNT,
    BRANCH,
    CARD,
    CUSTOMER,
    RAW_TABLES_BY_NAME,
    PRODUCT,
    RATES,
    TRANSACTION,
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
}


def at(day, hour=0, minute=0, second=0):
    """Return a timestamp on the given day, where day 1 is 1 March 2024."""
    return datetime(2024, 3, 1) + timedelta(
        days=day - 1, hours=hour, minutes=minute, seconds=second
    )


def to_decimal(amount):
    return None if amount is None else Decimal(str(amount))


def customer(cust_id, **values):
    return CUSTOMER, {"cust_id": cust_id, "name": "Ana Velt", **values}


def branch(branch_id, province="East", branch_name="Harbour", **values):
    return BRANCH, {
        "branch_id": branch_id,
        "province": province,
        "branch_name": branch_name,
        **values,
    }


def product(product_id, schm_type, **values):
    return PRODUCT, {"product_id": product_id, "schm_type": schm_type, **values}


def rate(currency_code, rate_to_npr):
    return RATES, {
        "currency_code": currency_code,
        "rate_to_npr": to_decimal(rate_to_npr),
    }


def account(account_id, balance=100, changed=at(1), scheme="SA", **values):
    return ACCOUNT, {
        "account_id": account_id,
        "customer_id": "C1",
        "branch_id": "B1",
        "account_balance": to_decimal(balance),
        "product_id": scheme,
        "schm_type": scheme,
        "lchg_time": changed,
        "landed_at": changed or at(1),
        **values,
    }


def card(card_number, account_id="A1", **values):
    return CARD, {
        "card_number": card_number,
        "account_id": account_id,
        "card_type": "DEBIT",
        **values,
    }


def transaction(tran_id, amount=10, created=at(2), **values):
    return TRANSACTION, {
        "tran_id": tran_id,
        "account_id": "A1",
        "branch_id": "B1",
        "tran_amount": to_decimal(amount),
        "tran_date": (created or at(2)).date(),
        "tran_particular": "Cash Deposit",
        "created_date": created,
        "modified_date": created,
        "landed_at": created or at(2),
        **values,
    }


# Default reference data: one branch, one product named after each scheme, and three exchange rates.
REFERENCE_ROWS = [
    branch("B1"),
    *[product(scheme, scheme) for scheme in ("SA", "CA", "FD", "RD", "LD")],
    rate("NPR", 1),
    rate("USD", 130),
    rate("JPY", "0.9"),
]


def make_arrow_table(table, rows):
    """Build an Arrow table from the rows that belong to `table`, falling back to its default reference rows."""
    records = [values for row_table, values in rows if row_table is table]
    records = records or [
        values for row_table, values in REFERENCE_ROWS if row_table is table
    ]
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    assert all(set(values) <= set(schema.names) for values in records)
    return pa.Table.from_pylist(records, schema)


def make_source(spark, rows):
    return lambda table: spark.createDataFrame(
        make_arrow_table(table, rows), table.schema
    )


def write_extracts(folder, rows):
    """Write a Parquet extract for every table, including empty ones, and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLES_BY_NAME.values():
        pq.write_table(make_arrow_table(table, rows), f"{folder}/{table.name}.parquet")
    return str(folder)


def tangled(seed):
    """Generate random low-cardinality rows so that ties, conflicting versions, nulls and boundary timestamps are common.

    The data is skewed: a third of the account states, cards and transactions belong to one account.
    """
    choice = random.Random(seed).choice
    cutoffs = [
        datetime(2024, 11, 3),
        datetime(2025, 1, 1),
        datetime(2025, 3, 9, 2),
        datetime(2025, 7, 1),
    ]
    offset_seconds = [-259_201, -259_200, -301, -1, 0, 1, 300, 259_200, 3_000_000]
    timestamps = [
        cutoff + timedelta(seconds=offset)
        for cutoff in cutoffs
        for offset in offset_seconds
    ]
    delays = [
        timedelta(seconds=delay)
        for delay in (0, 0, 0, 0, 60, 259_200, 259_201, 20_000_000)
    ]
    amounts = [None, 0, "0.05", 7, 7, 7, "1234.55", -3]
    currencies = [None, "NPR", "npr ", "NPR", "USD", "JPY", "CHF", ""]
    schemes = [None, "SA", "sa", "CA", "FD", "RD", "LD", " ld", "XX"]
    descriptions = [
        None,
        "Cash Deposit",
        " Cash Deposit ",
        "cash deposit",
        "POS Purchase",
        "Fund Transfer - Outward",
    ]

    def random_id(prefix, cardinality):
        canonical_id = f"{prefix}{choice(range(cardinality))}"
        return choice(
            [canonical_id] * 12
            + [
                canonical_id.lower(),
                f" {canonical_id} ",
                f"{canonical_id}\t",
                " ",
                None,
            ]
        )

    def random_account_id():
        return choice(["A1", random_id("A", 60), random_id("A", 60)])

    def random_timestamps():
        event_time = choice([*timestamps, None])
        return event_time, (event_time or choice(timestamps)) + choice(delays)

    rows = [
        *REFERENCE_ROWS,
        rate("XTS", 0),
        product("sa ", "SA", product_desc="o'clock saver"),
        product("XX", "XX"),
    ]
    rows += [account("A1", changed=datetime(2025, 12, 1), lien_amt=to_decimal(1))]
    for _ in range(12):
        rows.append(
            branch(
                random_id("B", 8),
                choice([None, "east", "West"]),
                choice([None, "harbour", "Main-st", ""]),
            )
        )
    for _ in range(60):
        contact = {
            "phone_number": choice([None, "12", f"000-000-00{choice(range(10, 40))}"]),
            "email": choice(
                [None, "a@b", f"U{choice(range(25))}@example.test", "u@example.test\n"]
            ),
        }
        rows.append(
            customer(
                random_id("C", 40),
                name=choice([None, "", "ana velt", "BO-RIM", "Ünal"]),
                **contact,
            )
        )
    for _ in range(400):
        changed_at, landed_at = random_timestamps()
        overrides = {
            "customer_id": random_id("C", 45),
            "branch_id": random_id("B", 9),
            "product_id": choice(schemes),
            "lien_amt": to_decimal(choice([None, 0, 0, 0, 0, 0, 5, -1])),
            "acct_cls_flg": choice([None, "N", "n", "Y", "?"]),
            "acct_crncy_code": choice(currencies),
        }
        rows.append(
            account(
                random_account_id(),
                choice(amounts),
                changed_at,
                choice(schemes),
                landed_at=landed_at,
                **overrides,
            )
        )
    for _ in range(80):
        expiry = choice([None, date(2025, 12, 31), date(2026, 1, 1)])
        card_type = choice([None, "debit", "CREDIT", "GIFT"])
        rows.append(
            card(
                random_id("K", 50),
                random_account_id(),
                card_type=card_type,
                card_expiry_date=expiry,
            )
        )
    for _ in range(1500):
        created_at, landed_at = random_timestamps()
        overrides = {
            "account_id": random_account_id(),
            "branch_id": random_id("B", 9),
            "tran_crncy": choice(currencies),
            "tran_date": choice([None] + [choice(timestamps).date()] * 9),
            "tran_particular": choice(descriptions),
            "tran_remarks": choice(
                [None, "", "rent", f"to a{choice(range(60))} rent", "to "]
            ),
            "modified_date": choice([None, created_at, choice(timestamps)]),
        }
        rows.append(
            transaction(
                random_id("T", 900),
                choice(amounts),
                created_at,
                landed_at=landed_at,
                **overrides,
            )
        )
    return rows + [row for row in rows[::9] if row[0] is not RATES]
