"""Data-quality and analytics jobs for a company directory, built on Spark.

The package reads paginated JSON exports and CSV review feeds, repairs what
can be repaired, quarantines the rest with a reason, removes duplicates,
loads the directory repeatably and answers analytical, audit and search
queries over it. Every job is a function from DataFrames to a DataFrame.
"""
