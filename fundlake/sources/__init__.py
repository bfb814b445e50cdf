"""Table readers, landing-file ingestion and gold-table sinks."""

from fundlake.sources.tables import (
    COMPANY_RAW_SCHEMA,
    FUND_RAW_SCHEMA,
    read_table,
    table_path,
)

__all__ = ["COMPANY_RAW_SCHEMA", "FUND_RAW_SCHEMA", "read_table", "table_path"]
