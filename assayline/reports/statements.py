"""Monthly statements: each account's payments and reversals with a running balance."""

from datetime import timedelta
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.money import add_cents, apply_per_part, cents, to_amount
from assayline.functions.times import time_slot
from assayline.operators.ordering import with_running_sums
from assayline.operators.skew import build_hot_key_predicate, join_materialized_lookup
from assayline.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema

STATEMENT_LINES_SCHEMA = schema(
    user_id=STRING,
    currency=STRING,
    month_start=DATE,
    line_number=LONG,
    transaction_id=STRING,
    line_type=STRING,
    posted_at=TIMESTAMP,
    line_amount=DOUBLE,
    opening_balance=DOUBLE,
    balance=DOUBLE,
)

_ACCOUNT_KEYS = ("user_id", "currency")
_STATEMENT_KEYS = (*_ACCOUNT_KEYS, "month_start")
_POSTING_ORDER = ("posted_at", "transaction_id", "line_type")


def postings(silver: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Build a PAYMENT line per transaction, plus a single REVERSAL if it has any chargebacks.

    A reversal is posted at the earliest chargeback's report time, but never before its payment.
    """

    def build_line(line_type: str, posted_at: Column, sign: int) -> Column:
        amount = (sign * F.col("amount")).alias("amount")
        return F.struct(
            F.lit(line_type).alias("line_type"), posted_at.alias("posted_at"), amount
        )

    disputes = chargebacks.groupBy("transaction_id").agg(
        F.min("reported_at").alias("reported_at")
    )
    payment = build_line("PAYMENT", F.col("event_ts_utc"), 1)
    reversal = build_line("REVERSAL", F.greatest("event_ts_utc", "reported_at"), -1)
    lines = F.when(F.isnull("reported_at"), F.array(payment)).otherwise(
        F.array(payment, reversal)
    )
    transactions = silver.join(disputes, "transaction_id", "left")
    return transactions.select(*_ACCOUNT_KEYS, "transaction_id", F.inline(lines))


def build_statement_lines(lines: DataFrame) -> DataFrame:
    """Add line numbers and balances to stored :func:`postings`, per account and month.

    An account is a (user, currency) pair. A NaN or infinite amount gives a null ``line_amount``
    and does not affect the balance. Hot accounts are sorted in one-minute buckets to limit skew.
    """
    bucket = F.when(
        build_hot_key_predicate(lines, _ACCOUNT_KEYS),
        time_slot("posted_at", timedelta(minutes=1)),
    )
    lines = lines.withColumns(
        {
            "month_start": F.trunc(F.to_date("posted_at"), "month"),
            "line_amount": to_amount(cents("amount")),
            "cents": apply_per_part(F.zeroifnull, cents("amount")),
            "line": F.lit(1),
        }
    )
    monthly_totals = lines.groupBy(*_STATEMENT_KEYS).agg(
        add_cents("cents").alias("cents")
    )
    account_window = Window.partitionBy(*_ACCOUNT_KEYS).orderBy("month_start")
    opening_cents = add_cents(
        "cents", account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances = monthly_totals.select(
        *_STATEMENT_KEYS, opening_cents.alias("opening")
    )
    numbered = with_running_sums(
        lines, _STATEMENT_KEYS, _POSTING_ORDER, bucket, ["line", "cents"]
    )
    derived_columns = {
        "line_number": F.col("running_line"),
        "opening_balance": to_amount("opening"),
        "balance": to_amount(apply_per_part(add, "opening", "running_cents")),
    }
    statement_lines = join_materialized_lookup(
        numbered, opening_balances, _STATEMENT_KEYS
    ).withColumns(derived_columns)
    return statement_lines.select(*STATEMENT_LINES_SCHEMA.names)
