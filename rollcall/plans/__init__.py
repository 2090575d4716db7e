"""Jobs of ``(spark, data_dir)``: read the tables, run operators, write results."""
