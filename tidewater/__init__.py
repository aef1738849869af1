"""Validation and enrichment of keyed event records on Spark.

Reads topic dumps of JSON sales orders and product registrations, checks them
against declared message contracts, routes rejects to a dead-letter dataset,
filters and re-keys the rest, compacts the product changelog and joins each
order to the product version that was current at its time, for tables and
for streams.
"""
