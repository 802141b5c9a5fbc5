"""Data quality rules, the quality gate that enforces them, and audits for issues the gate cannot detect."""
