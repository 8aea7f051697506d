"""effcast: cluster-workload efficiency analytics and forecasting on Spark.

The package reads cluster usage traces, computes each job's resource
efficiency (used over requested CPU, memory and disk), turns the results
into per-job interval series, prepares lagged and split examples, scores
and evaluates forecasters, and summarises tuning experiments -- for every
job of the fleet at once, as DataFrame jobs.
"""

__version__ = "0.1.0"
