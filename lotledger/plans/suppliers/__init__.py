"""Supplier documentation requests, follow-up priorities and supplier name matching."""
