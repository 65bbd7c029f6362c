"""Jobs over whole tables: each takes a SparkSession and a folder of tables."""
