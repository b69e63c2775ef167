"""Relational operators: landing, exposure, checks, reports, profiles, lineage and history."""
