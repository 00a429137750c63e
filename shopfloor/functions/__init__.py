"""Column expressions shared by the queries: selectors, periods, rounding, labels."""
