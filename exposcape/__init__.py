"""exposcape: air-quality exposure estimation on Spark.

Daily monitor readings are cleaned into a sparse site x month series, a bagged
k-nearest-neighbour inverse-distance-weighted (IDW) model in (longitude,
latitude, scaled month) space is tuned by k-fold cross-validation, and the
tuned model estimates pollution at census-block centroids, which are rolled up
into annual exposure figures.

Every job is a function from DataFrames to DataFrames; pollutant, fold, bag
and configuration are key columns rather than driver-side loops.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
