"""Column expressions shared by all jobs. They are built from Spark SQL functions only."""
