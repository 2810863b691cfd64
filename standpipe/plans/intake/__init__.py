"""Staging and validation of delivered exports, cells, lookups and workbooks."""
