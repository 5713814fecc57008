"""Statistical models of conversion, order value and media effect, fitted on all users."""
