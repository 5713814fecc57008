"""Approximations that trade a known error for less computation, and uncertainty estimates for exact results."""
