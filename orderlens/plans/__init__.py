"""Entry points: reports as functions of (spark, folder), table-writing jobs, command line and session settings."""
