"""Reusable DataFrame operators: lineage, current rows, quality rules, upserts, profiles, ranking."""
