"""Models that are trained on the data, versioned in a warehouse and applied inside Spark query plans."""
