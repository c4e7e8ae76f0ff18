"""Analyses: functions from typed DataFrames to result DataFrames.

Each function takes the columns it needs by name, so it runs on any table with
those columns, batch or streaming where the operation allows it.
"""
