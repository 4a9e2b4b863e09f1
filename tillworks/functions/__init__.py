"""Column expressions for monetary amounts, timestamps, strings and CSV fields.

Helpers whose names end in ``_sql`` return SQL strings for use in catalog views.
"""
