"""Column expression helpers: exact decimal money rules, names, JSON cells, statement text."""
