"""Film rentals: sales star schema, revenue cubes, customer accounts, inventory and film lists."""
