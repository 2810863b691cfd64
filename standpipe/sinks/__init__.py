"""Writers for reports and tables. All are safe to rerun and never delete existing output."""
