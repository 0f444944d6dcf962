"""velocast: hourly demand exploration, feature recipes, regression models and
forecasts expressed as Spark DataFrame jobs.

Sub-packages:

- ``sources``: table and CSV readers/writers, the raw upload feed parser.
- ``functions``: column expressions (calendar features, target transforms).
- ``operators``: fitted feature steps, Gram aggregates, models, resampling,
  exploration tables and rental-history maintenance.
- ``plans``: end-to-end jobs, each a function of ``(spark, base_dir)``.
- ``streaming``: Structured Streaming versions of the feed and scoring jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
