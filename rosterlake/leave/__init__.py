"""Holidays, quotas and leave: loads, reports and alerts."""
