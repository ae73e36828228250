"""Validation, profiling and audits that detect data quality issues and trace dropped rows."""
