"""kibble: a Spark-native sales warehouse and reporting library for a pet-shop chain.

Wide, messy sale exports are typed, normalised into a snowflake of sixteen
dimensions and one fact table with deterministic keys and integrity checks,
merged incrementally, and summarised into reports on products, customers,
time, stores, suppliers and product quality.  Every step is a DataFrame
transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
