"""Ready-made jobs over a folder holding the configuration and data tables.

Each job takes ``(spark, folder)`` plus keyword parameters with the defaults of the shipping
data-quality setup (entity 101 is the landed carrier feed, 102 the account register, 103 the
landing manifest and 104 the results history), and returns a DataFrame.
"""
