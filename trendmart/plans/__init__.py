"""Jobs of (spark, folder of landed tables), and SQL statements of what they return."""
