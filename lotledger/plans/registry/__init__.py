"""Catalogue reconciliation against the external registry, with history and predictions."""
