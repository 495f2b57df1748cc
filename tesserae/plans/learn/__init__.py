"""Learned models over the warehouse data: churn risk, match outcomes and song recommendations.

Features are built with DataFrame aggregations and models are fitted with Spark ML,
so training is distributed like the rest of the jobs.
"""
