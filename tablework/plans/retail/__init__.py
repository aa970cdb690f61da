"""Retail: order lines from workbooks, totals per customer and customer segments."""
