"""Column functions: text (road numbers, decimal commas), values (recodes) and geometry."""
