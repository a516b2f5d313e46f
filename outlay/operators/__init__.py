"""Core analysis transformations: functions that take DataFrames and rules and return DataFrames.

Throughout this package, `lines` refers to the rows of the cleaned ledger.
"""
