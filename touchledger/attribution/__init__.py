"""Attribution jobs: the credit ledger, variants of the five rule-based models, and data-driven models."""
