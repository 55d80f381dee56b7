"""Purchase forecasting for an online shop with Spark.

Uses a behaviour log and the user, product and review tables to predict which users will make a purchase in the
coming week, by category and shop.
"""

__version__ = "0.1.0"
