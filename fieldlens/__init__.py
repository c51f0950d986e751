"""fieldlens: field-sales and retail-distribution analytics on Spark.

Raw sales-force exports (order lines, outlet master, staff roster, beat master,
productivity, beat coverage, UPC pivot, visit-line product export, channel
summary) are cleaned into typed tables, and every report is a function from
DataFrames to a DataFrame, so each one runs as a lazy Spark plan that Catalyst
optimises and a cluster executes.
"""

__version__ = "0.1.0"
