"""E-commerce clickstream analytics on Spark.

``functions``  column expressions
``operators``  DataFrame transformations
``models``     scoring, segmentation, forecasting and recommendation models
``graphs``     connected components, community detection and random walks
``sources``    CSV exports, topics, Parquet tables and databases
``jobs``       batch jobs that write tables
``streaming``  streaming jobs that update tables from the event topic
``plans``      utilities for building skew-resistant query plans
``queries``    every report and job, ready to run on a directory of shop data
``cli``        the ``shoptrail`` command
``llm``        LLM corpus preparation; optional, and no other subpackage depends on it
"""

__version__ = "0.2.0"
