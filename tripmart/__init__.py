"""tripmart: Spark jobs that profile, validate, cleanse and model trip records
as a star schema, answer revenue questions over it, and keep it current as
new files arrive."""

__version__ = "0.1.0"
