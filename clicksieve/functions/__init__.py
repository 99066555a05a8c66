"""Column expressions for time arithmetic, bot detection rules, IP addresses, URLs and JSON."""
