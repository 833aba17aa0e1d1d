"""Models trained on the warehouse with Spark ML and Spark SQL."""
