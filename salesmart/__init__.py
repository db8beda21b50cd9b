"""salesmart: a Spark-native sales warehouse.

Raw sales files become an analytics-ready star schema through plain DataFrame jobs:
ingest and defect logging, cleaning, key checks, upserts and cascades, a master
calendar, cost bands, order and monthly roll-ups against targets, reseller
geography, and exports.
"""

__version__ = "0.1.0"
