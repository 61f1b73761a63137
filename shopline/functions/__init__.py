"""Column expressions shared by the staging, mart and audit jobs."""

from shopline.functions.cleaning import (
    AMOUNT,
    MONEY,
    QUANTITY,
    clean_text,
    is_valid_email,
    net_amount,
    null_tokens,
    parse_money,
    parse_quantity,
    safe_boolean,
    safe_date,
    safe_timestamp_ntz,
    title_case,
)
from shopline.functions.json_fields import with_json_fields

__all__ = [
    "AMOUNT",
    "MONEY",
    "QUANTITY",
    "clean_text",
    "is_valid_email",
    "net_amount",
    "null_tokens",
    "parse_money",
    "parse_quantity",
    "safe_boolean",
    "safe_date",
    "safe_timestamp_ntz",
    "title_case",
    "with_json_fields",
]
