"""Domain queries and whole jobs built from the operators; each query takes (spark, root)."""
