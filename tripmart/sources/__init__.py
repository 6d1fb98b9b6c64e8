"""Sources and sinks: Parquet with a stable row ordinal, and the strict text-feed parser."""
