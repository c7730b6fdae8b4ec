"""Analyses built from the sources and operators, and the jobs that run them
over a folder of tables (each job takes ``(spark, tables_dir)``)."""
