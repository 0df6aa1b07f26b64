"""Fixed codebooks of the warehouse and their encoding.

Facts carry codebook ids by default. Matching is exact: no trimming and no case
folding, so ``brl`` and `` BRL`` are not ``BRL``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency codebook: id to code.
CURRENCY_CODEBOOK = {1: "BRL", 2: "UYP", 3: "ARS"}

# Gateway codebook: id to code.
GATEWAY_CODEBOOK = {1: "SLOPE_PROVIDER", 2: "SPREEDLY_PAYU", 3: "SPREEDLY_ADYEN", 4: "WOMPI",
                    5: "ADYEN", 6: "KALA", 7: "GOD-PAY", 8: "WALLET", 9: "PAYMENT"}

# Payment method codebook: id to code.
METHOD_CODEBOOK = {1: "ADJUSTMENT", 2: "TRANSFER", 3: "TRANSFER_LINK", 4: "CREDIT", 5: "BONO",
                   6: "CASH", 7: "REFUND", 8: "SMART_LINK", 9: "CREDIT_CARD",
                   10: "BOLETO_BANCARIO", 11: "LENDING", 12: "ANNULMENT"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode(c: Column | str, codebook: dict[int, str]) -> Column:
    """The codebook id of a code as BIGINT; NULL for NULL or unlisted codes.

    A literal map lookup, which Catalyst folds into the projection: no join.
    """
    pairs = []
    for key, code in codebook.items():
        pairs += [F.lit(code), F.lit(key).cast("long")]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def decode(c: Column | str, codebook: dict[int, str]) -> Column:
    """The code of a codebook id; NULL for NULL or unlisted ids."""
    pairs = []
    for key, code in codebook.items():
        pairs += [F.lit(key).cast("long"), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), _col(c).cast("long"))


def is_unmapped(c: Column | str, codebook: dict[int, str]) -> Column:
    """True for a non-NULL code the codebook does not list."""
    col = _col(c)
    return col.isNotNull() & ~col.isin(list(codebook.values()))
