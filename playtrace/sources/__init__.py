"""Reading inputs with declared schemas, conforming the play feeds, and writing
date-partitioned Parquet tables (full writes, partition replacement, insert-only
merges and upserts)."""
