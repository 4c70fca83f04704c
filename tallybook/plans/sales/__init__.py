"""A retailer's weekly sales: cleansing, shares, trends and forecasts.

These analyses include duplicate and restated rows. To use only the latest version of each week,
run them on the output of ``tallybook.jobs.merged_tables.LatestSales``.
"""
