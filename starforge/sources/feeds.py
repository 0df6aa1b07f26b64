"""Declared layout of the two feeds.

Each feed is a folder of headerless ``;``-separated files whose fields bind to
columns by position. A :class:`FeedSpec` holds everything the parsers,
validators and loaders need to know about one feed, so that no operator
hard-codes a column list.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType()}


@dataclass(frozen=True)
class FeedSpec:
    name: str                       # folder name of the feed
    staging_table: str              # table the staged rows are appended to
    columns: tuple[tuple[str, str], ...]   # (name, type) in file order
    id_column: str                  # source id, unique per loaded row
    required: tuple[str, ...]       # columns besides the id that may not be NULL
    lengths: dict[str, int] = field(default_factory=dict)   # declared character lengths
    required_dates: tuple[str, ...] = ()    # yyyyMMdd columns that must be a calendar day
    optional_dates: tuple[str, ...] = ()    # yyyyMMdd columns that may be NULL
    zero_dates: tuple[str, ...] = ()        # date columns where 0 is allowed (the sentinel)
    amount_column: str = "amount"

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def date_columns(self) -> list[str]:
        return list(self.required_dates) + list(self.optional_dates)

    @property
    def integer_columns(self) -> list[str]:
        return [n for n, t in self.columns if t == "bigint"]

    @property
    def decimal_columns(self) -> list[str]:
        return [n for n, t in self.columns if t == "double"]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _TYPES[t]) for n, t in self.columns])


PAYMENTS = FeedSpec(
    name="payments",
    staging_table="stg_payments",
    columns=(("payment_id", "bigint"), ("currency_code", "string"), ("gateway_code", "string"),
             ("payment_method", "string"), ("payment_date", "bigint"),
             ("token_customer", "string"), ("is_credit", "string"), ("is_debit", "string"),
             ("amount", "double")),
    id_column="payment_id",
    required=("is_credit", "is_debit"),
    lengths={"currency_code": 3, "gateway_code": 20, "payment_method": 20,
             "token_customer": 50, "is_credit": 1, "is_debit": 1},
    required_dates=("payment_date",),
)

CHARGEBACKS = FeedSpec(
    name="chargebacks",
    staging_table="stg_chargebacks",
    columns=(("chargebacks_id", "bigint"), ("payment_date", "bigint"),
             ("notification_date", "bigint"), ("debit_date", "bigint"),
             ("currency_code", "string"), ("token_customer", "string"), ("amount", "double"),
             ("is_fraud", "string")),
    id_column="chargebacks_id",
    required=("is_fraud",),
    lengths={"currency_code": 3, "token_customer": 50, "is_fraud": 1},
    required_dates=("payment_date",),
    optional_dates=("notification_date", "debit_date"),
    zero_dates=("debit_date",),
)

FEEDS = {PAYMENTS.name: PAYMENTS, CHARGEBACKS.name: CHARGEBACKS}
