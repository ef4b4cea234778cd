"""Column builders: fiscal calendar, business codes and money arithmetic, all built-in Spark expressions."""
