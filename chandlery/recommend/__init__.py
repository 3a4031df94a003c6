"""Product recommendations based on popularity and co-purchases.

A purchase is a (customer, product) pair with at least one sale. A basket is all of a customer's
purchases, regardless of date.
"""
