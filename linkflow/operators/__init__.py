"""Reusable operators over DataFrames: relational, ordering, aggregates, linear referencing,
spatial, graph and model fitting."""
