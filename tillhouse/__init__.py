"""Tillhouse: Spark ETL for retail product, customer and sales data, from source API to marts."""
