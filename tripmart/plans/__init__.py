"""End-to-end jobs composed from the operators: star schema, daily report, monthly loads."""
