"""Reports on current and historical balances."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, count, explode, expr, greatest, least, lit

from cofferlake.functions.dates import day, month_label, month_start, month_range
from cofferlake.functions.money import MONEY_TYPE, TOTAL_AMOUNT_TYPE, exact_ratio, total
from cofferlake.gold.dimensions import IS_DEPOSIT
from cofferlake.gold.facts import with_balance_npr
from cofferlake.kpis.accounts import BALANCE_EXPRESSIONS, with_dimensions
from cofferlake.operators.frames import union_all
from cofferlake.operators.joins import join_lookup


def aggregate_daily_balances_by_month(history: DataFrame, year: int) -> DataFrame:
    """Compute each account's days open and its average and minimum end-of-day balance per month of `year`.

    Each version is weighted by the days it was valid in the month, which avoids exploding to one row
    per day. Balances are in the account's own currency.
    """
    intervals = (
        history.where("acct_cls_flg <> 'Y'")
        .select(
            "account_id",
            "account_balance",
            greatest(expr("CAST(valid_from AS DATE)"), day(date(year, 1, 1))).alias(
                "first_day"
            ),
            least(
                expr("date_sub(CAST(valid_to AS DATE), 1)"), day(date(year, 12, 31))
            ).alias("final_day"),
        )
        .where("first_day <= final_day")
    )
    # An account has at most one interval per day, so it is safe to repartition before exploding into months.
    monthly_balances = (
        intervals.repartition("account_id")
        .withColumn("month", explode(month_range("first_day", "final_day")))
        .withColumn(
            "days",
            expr(
                "datediff(least(final_day, last_day(month)), greatest(first_day, month)) + 1"
            ),
        )
        .groupBy("account_id", "month")
        .agg(
            expr("CAST(sum(days) AS INT) AS days_open"),
            expr("sum(account_balance * days) AS balance_days"),
            F.min("account_balance").alias("min_balance"),
        )
    )
    # Double rounding is safe: with six decimal places and a divisor of at most 31, it cannot create a false tie.
    avg_balance = expr(f"CAST(balance_days / days_open AS {MONEY_TYPE}) AS avg_balance")
    return monthly_balances.select(
        "account_id",
        month_label("month").alias("balance_month"),
        "days_open",
        avg_balance,
        "min_balance",
    )


def compute_month_end_totals(
    history: DataFrame,
    branches: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute bank-wide month-end open accounts, deposits, loans and CASA ratio from `start_date` to `end_date`.

    Versions are pre-aggregated by the range of month ends they cover, so only a few rows are exploded
    into months. FX rates have no effective date, so every month is converted at the current rate.
    """
    first_month = day(start_date.replace(day=1))
    last_month = day(end_date.replace(day=1))
    open_balances = with_dimensions(
        with_balance_npr(history.where("acct_cls_flg <> 'Y'"), rates),
        branches,
        products,
    )
    sum_exprs = [
        expr(f"sum({amount}) AS {name}") for name, amount in BALANCE_EXPRESSIONS.items()
    ]
    range_totals = open_balances.groupBy(
        greatest(month_start(expr("CAST(valid_from AS DATE)")), first_month).alias(
            "since"
        ),
        least(
            add_months(month_start(expr("CAST(valid_to AS DATE)")), -1), last_month
        ).alias("until"),
    ).agg(count("*").alias("accounts"), *sum_exprs)
    full_range = history.sparkSession.range(1).select(
        first_month.alias("since"), last_month.alias("until"), lit(0).alias("accounts")
    )
    monthly_totals = (
        union_all([range_totals, full_range], fill_missing=True)
        .where("since <= until")
        .withColumn("month", explode(month_range("since", "until")))
        .groupBy(month_label("month").alias("report_month"))
        .agg(
            F.sum("accounts").alias("active_accounts"),
            *[total(name).alias(name) for name in BALANCE_EXPRESSIONS],
        )
    )
    return monthly_totals.withColumn(
        "casa_ratio", exact_ratio("casa_npr", expr("casa_npr + term_npr"))
    )


def compute_currency_exposure(balances: DataFrame, products: DataFrame) -> DataFrame:
    """Sum open deposits and loans per currency, with loans minus deposits in NPR (null without an FX rate)."""
    open_balances = join_lookup(
        balances.where("NOT is_closed"),
        products.select("product_id", "product_group"),
        "product_id",
    )
    position_expr = f"CASE WHEN product_group = 'LOAN' THEN abs(balance_npr) WHEN {IS_DEPOSIT} THEN -balance_npr END"
    return open_balances.groupBy("acct_crncy_code").agg(
        count("*").alias("open_accounts"),
        total(expr(f"IF({IS_DEPOSIT}, account_balance, NULL)")).alias("deposits"),
        total(expr("IF(product_group = 'LOAN', abs(account_balance), NULL)")).alias(
            "loans"
        ),
        expr(f"CAST(sum({position_expr}) AS {TOTAL_AMOUNT_TYPE}) AS net_position_npr"),
    )
