"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenisation and sharding.

Unless documented otherwise, an operator returns one row per input row with its result columns added. An input
column with the same name as a result column is overwritten; all others pass through unchanged.
"""
