"""Fact store maintenance and audits."""
