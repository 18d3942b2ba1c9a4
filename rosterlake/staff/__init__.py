"""Employees and their employment history: loads, headcounts, turnover and pay."""
