"""Declarative data quality rules, the code that evaluates them, and audits that list the failing rows."""
