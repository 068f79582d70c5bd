"""Schemas and readers for the payment tables and their lookups."""

from payscope.sources.schemas import (
    MESSAGES_SCHEMA,
    METHODS_SCHEMA,
    PAYMENT_COLUMNS,
    PAYMENTS_SCHEMA,
    PRODUCTS_SCHEMA,
    SEGMENTS_SCHEMA,
)
from payscope.sources.tables import PaymentTables, read_payments, read_tables

__all__ = [
    "MESSAGES_SCHEMA",
    "METHODS_SCHEMA",
    "PAYMENT_COLUMNS",
    "PAYMENTS_SCHEMA",
    "PRODUCTS_SCHEMA",
    "SEGMENTS_SCHEMA",
    "PaymentTables",
    "read_payments",
    "read_tables",
]
