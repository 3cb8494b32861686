"""Jobs: each reads the stored tables from a folder, runs operators and returns a DataFrame.

Every job takes (spark, tables_dir). Jobs that store results write them under the shared
folder named by spark.checkpoint.dir and return what they wrote.
"""
