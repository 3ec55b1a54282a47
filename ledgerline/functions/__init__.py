"""Column standardisers built from Spark's built-in expressions (no Python UDFs)."""

from ledgerline.functions.money import (
    currency_lenient_account,
    currency_lenient_txn,
    currency_strict,
    parse_amount,
)
from ledgerline.functions.text import (
    NULL_TOKENS,
    clean_country,
    clean_email,
    clean_name,
    clean_phone,
    clean_status,
    clean_type,
    collapse_whitespace,
    null_tokens,
    strip,
    title_case,
    upper_code,
)
from ledgerline.functions.times import parse_birth_date, timestamp_lenient, timestamp_utc, with_parsed_time

__all__ = [
    "NULL_TOKENS", "clean_country", "clean_email", "clean_name", "clean_phone", "clean_status",
    "clean_type", "collapse_whitespace", "currency_lenient_account", "currency_lenient_txn",
    "currency_strict", "null_tokens", "parse_amount", "parse_birth_date", "strip", "timestamp_lenient",
    "timestamp_utc", "title_case", "upper_code", "with_parsed_time",
]
