"""Column expressions shared by the operators: parsing, calendar, risk and error metrics.

Parameters of type ``str`` accept a column name or any SQL expression.
"""
