"""Readers for stored tables, incoming files, forecast exports, lookups and survey workbooks."""
