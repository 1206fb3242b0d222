"""Readers for the raw source tables and the feed folder."""

from ledgerlens.sources.tables import (
    read_approval_invoices,
    read_approval_log,
    read_invoice_feed,
    read_invoices,
    read_source,
    read_vendor_master,
    source_path,
    source_version,
    stream_source,
)

__all__ = [
    "read_approval_invoices",
    "read_approval_log",
    "read_invoice_feed",
    "read_invoices",
    "read_source",
    "read_vendor_master",
    "source_path",
    "source_version",
    "stream_source",
]
