"""Health insurance claims processing on Apache Spark, from ingestion to adjudication.

Claims are fetched from clearinghouses and hospitals, landed as JSON in a raw zone, normalised to
typed Parquet in a processed zone, loaded into a staging table and deduplicated to one current row
per claim. Reports, streaming jobs and models monitor each of these stages.
"""

__version__ = "0.1.0"
