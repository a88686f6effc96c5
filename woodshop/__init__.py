"""woodshop: Spark jobs for a furniture maker's order, stock, purchasing,
production and staff records."""
