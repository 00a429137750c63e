"""Queries: report questions, table maintenance, orders, ad hoc SQL, insights."""
