"""freightlens: supply-chain analytics on Apache Spark.

Raw logistics feeds (shipments, customer orders, purchase orders, inventory
counts and six reference tables) go through quality rules, cleaning and
feature engineering into a layer of summary tables, demand forecasts, a
late-delivery risk model, inventory policies and a carrier reallocation.
Every step is a function from DataFrames to a DataFrame, so Catalyst plans
the whole chain and Spark distributes it.
"""

from freightlens.config import Params

#: Part of the key under which derived tables are stored: raise it when a job computes something else.
__version__ = "0.2.0"

__all__ = ["Params"]
