"""marquee: turn raw movie-catalogue deliveries into typed relational tables with Spark.

Bronze deliveries carry nested cast, crew and catalogue lists as JSON text. The
library parses and explodes them into silver tables, keeps current and historical
views of each title, checks data quality, and builds analytic, graph and model
outputs on top, all as DataFrame plans that Spark distributes.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
