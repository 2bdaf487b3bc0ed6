"""Retail analytics: revenue, customers, returns, inventory, incidents and forecasts.

Revenue is the sum of ``ext_sales_price``; returns are not deducted. Unless a query states otherwise, facts with a null
or unknown date are excluded and a sum over no values is null. Facts are aggregated by item or customer key before
being joined to those dimensions, which grow with the business and may be too large to broadcast.
"""
