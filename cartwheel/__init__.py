"""cartwheel: a Spark-native clickstream feature, scoring and model-monitoring library.

The library turns raw shop events into validated click events, computes user and
session features in batch and with Structured Streaming, builds point-in-time
correct training sets, trains and applies a purchase-propensity model with Spark
ML, and checks models and live traffic with sliced AUC, drift tests, canary
comparison and A/B statistics.  Every operator is a ``DataFrame -> DataFrame``
function, so the same code serves batch jobs, streams and tests.
"""

__version__ = "0.1.0"
