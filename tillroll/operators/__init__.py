"""Analyses, reports, dashboard calculations and data-quality checks.

Every function takes DataFrames and returns a lazy DataFrame.
"""
