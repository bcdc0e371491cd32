"""A Spark lakehouse that turns raw JSON car sales into clean tables and reports.

Sale files land unchanged in Bronze, are cleaned into Silver (one sale per vehicle) and are
aggregated by model into Gold, which feeds a serving database and the dashboard.
"""

__version__ = "0.1.0"
