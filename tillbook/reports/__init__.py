"""Sales reporting on top of the fact table: breakdowns, targets, products and customers."""
