"""snapstar: turn repeated JSON snapshots of transport feeds into star schemas on Spark.

Three feeds are handled: bike-dock availability, EV charge-connector status and
road disruptions. Raw snapshot elements are cleaned into typed staging rows,
validated against the warehouse constraints, and merged into type-1 dimensions
and change facts, in batch or as a Structured Streaming job.
"""

__version__ = "0.1.0"
