"""Zoning, forecasting and scoring models, trained entirely in Spark on data from the lake."""
