"""Journey analysis for converting and non-converting users: steps, paths, channel roles, funnels and timing."""
