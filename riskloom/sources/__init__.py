"""Input tables, CSV export shards and model-table storage."""

from riskloom.sources.tables import (
    CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, SCHEMAS, SENTINEL_SESSION, SIGNUP_CATEGORICALS,
    VECTOR_COLUMN, VECTOR_DIM, Tables, read_table,
)

__all__ = [
    "CATEGORICAL_COLUMNS", "NUMERIC_COLUMNS", "SCHEMAS", "SENTINEL_SESSION",
    "SIGNUP_CATEGORICALS", "VECTOR_COLUMN", "VECTOR_DIM", "Tables", "read_table",
]
