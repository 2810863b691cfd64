"""The fact table, the reports and the key tables that the dashboard loads."""
