"""Loaders: raw delimited lines, mail files and JSON payloads into typed tables.

Every loader is a projection and filter over a DataFrame of lines, so it works
unchanged on a batch table or a streaming DataFrame, and Catalyst prunes the
fields a query never reads.
"""
