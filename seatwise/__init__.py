"""seatwise: year-over-year seat-inventory tables built on Spark.

The package merges this year's seat inventory with last year's same-date and
same-weekday values on a four-part match key, keeps rows of either side,
decodes the composite flight key and loads the result into catalog tables,
partitioned folders or streams.  Everything runs as Spark DataFrame plans.
"""

__version__ = "0.1.0"
