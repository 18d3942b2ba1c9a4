"""Flagged messages and the resulting strikes, salary deductions and conduct cases."""
