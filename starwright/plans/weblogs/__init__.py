"""Web server access logs: schema-on-read parsing and traffic reports."""
