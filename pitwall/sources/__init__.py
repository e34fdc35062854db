"""Readers for the landing tables: the delivery ledger, race JSON documents and race logs."""
