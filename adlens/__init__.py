"""adlens: post-campaign analysis of advertising delivery data on Apache Spark.

The library turns raw ad-platform exports into clean, current delivery rows,
derives media and time features, profiles data quality, fits and compares
regression models, explains and diagnoses predictions, and produces
wasted-spend, budget-allocation and what-if tables.

Every operator takes and returns Spark DataFrames; only bounded summaries
(statistics, p x p matrices, fitted coefficients) ever reach the Spark driver.
"""

__version__ = "0.1.0"
