"""Generic layer operators over DataFrames.

Each operator is a lazy ``DataFrame -> DataFrame`` function (or returns a pair
of frames for splits). Column names and rules are arguments, so the operators
work for data of any domain.
"""
