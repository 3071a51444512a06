"""forkcast: food-delivery market analytics on Spark.

From tables of restaurants, diners, orders and reviews the library profiles
data quality, produces descriptive reports, scores each area and cuisine
market on demand against competition, trains random-forest classifiers
and answers "where should this concept open?" and "what
should this site serve?" for whole tables of requests.

Every operator is a function from DataFrames to a DataFrame.  Batch jobs in
:mod:`forkcast.plans` wire them together, write their results and keep the
fitted models, label dictionaries and the serving feature table in a store.
"""

__version__ = "0.1.1"
