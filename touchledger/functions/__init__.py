"""Column expressions for monetary amounts, timezone-naive timestamps, names and attribution weights."""
