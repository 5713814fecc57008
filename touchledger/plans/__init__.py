"""Jobs that write and maintain stored tables: loading, rebuilding, merging feeds, refreshing and exporting."""
