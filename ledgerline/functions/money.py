"""Currency codes and money amounts.

Two currency profiles exist. The lenient one keeps every code and fills a missing one with USD;
the strict one keeps only an allowed list (USD and EUR by default), relabels any other present
value as the default and leaves a missing value missing. Amounts are parsed straight to
``decimal(18,2)`` and never pass through a floating-point type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip, trimmed

AMOUNT_TYPE = "decimal(18,2)"
# An optional sign, digits with an optional point and fraction, and an optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

STRICT_CURRENCIES = ("USD", "EUR")
DEFAULT_CURRENCY = "USD"


def _squeeze_code(c: Column) -> Column:
    """Upper-case and remove every dollar sign and every space."""
    return F.translate(F.upper(c), "$ ", "")


def currency_lenient_txn(c: Column) -> Column:
    """Transactions: missing or blank becomes USD; else the squeezed code, null if nothing is left."""
    squeezed = _squeeze_code(c)
    return (
        F.when(c.isNull() | (strip(c) == ""), F.lit(DEFAULT_CURRENCY))
        .when(squeezed != "", squeezed)
    )


def currency_lenient_account(c: Column) -> Column:
    """Accounts: missing becomes USD; else the squeezed code, so blank and ``$`` become null."""
    squeezed = _squeeze_code(strip(c))
    return F.when(c.isNull(), F.lit(DEFAULT_CURRENCY)).when(squeezed != "", squeezed)


def currency_strict(c: Column, allowed=STRICT_CURRENCIES, default: str = DEFAULT_CURRENCY) -> Column:
    """Allowed codes survive, any other present value becomes ``default``, missing stays missing."""
    squeezed = _squeeze_code(c)
    return F.when(c.isNotNull(), F.when(squeezed.isin(list(allowed)), squeezed).otherwise(F.lit(default)))


def parse_amount(c: Column) -> Column:
    """Parse money text: drop ``$``, then ``USD``, then commas; a finite number rounds half up.

    ``$1,234.50`` and ``usd 1234.5`` give 1234.50 and ``1E3`` gives 1000.00, while ``EUR 5``,
    ``(5)``, ``12D``, ``inf`` and values too wide for ``decimal(18,2)`` give null.
    """
    text = F.replace(F.replace(F.replace(F.upper(c), F.lit("$"), F.lit("")), F.lit("USD"), F.lit("")),
                     F.lit(","), F.lit(""))
    text = trimmed(text)
    plain = c.rlike(_NUMBER)  # most are: nothing to drop
    return F.when(plain, c.try_cast(AMOUNT_TYPE)).when(text.rlike(_NUMBER), text.try_cast(AMOUNT_TYPE))
