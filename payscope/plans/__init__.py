"""Reports and jobs.

Each report is a DataFrame function over prepared payment rows; each
``*_job(spark, data_dir)`` reads the tables of a data folder and runs one
report or job end to end, returning a lazy DataFrame.
"""
