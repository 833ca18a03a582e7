"""recolab: recommender analytics as Spark DataFrame jobs.

Two feedback kinds are covered:

* explicit star ratings of films (ingest, profiling, per-user splits, biased
  matrix factorisation, k-means segments for new users, top-N lists, error and
  ranking metrics);
* implicit feedback from nested review and ownership logs with a store
  catalogue (ingest and cleaning, profiling, k-core filtering, temporal
  leave-one-out, negative sampling, popularity / factorisation / neural
  rankers, leave-one-out evaluation).

Every operator is a function from DataFrames to a DataFrame.  The
``recolab.plans`` modules wire them into jobs that take a data folder.
"""

__all__ = ["session"]
