"""Model fitting and evaluation.

Examples are never collected to the driver. One distributed pass aggregates them into moments per season or week, any
number of linear models are fitted from those statistics, and the coefficients are joined back to score the examples.
"""
