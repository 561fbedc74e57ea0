"""Ready-made queries. Each takes a session and a data folder and returns a DataFrame.

``sources.dataset`` describes the folder. The ``sql`` package states many of the results a second time, in SQL.
"""
