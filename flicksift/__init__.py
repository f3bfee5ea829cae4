"""flicksift: a collaborative-filtering movie recommender built on Spark DataFrames.

The library trains and evaluates matrix-factorization models on rating tables,
builds a cosine nearest-neighbour index over item vectors, computes top-N lists
for every user, re-scores each user's list as new ratings stream in, and
assembles catalogue-enriched slates for all users at once.

Every public operator takes and returns DataFrames; jobs that write take their
output folders as arguments or derive them from the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
