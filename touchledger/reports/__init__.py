"""Reports that compare attributed revenue with spend by channel, by campaign and over time."""
