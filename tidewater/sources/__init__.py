"""Readers: tables, text, CSV, JSON, JDBC and message logs (batch or stream)."""

from tidewater.sources.files import (read_table, scan_csv, scan_csv_raw, scan_json_inferred,
                                     scan_numbered_lines, scan_parquet, scan_text)
from tidewater.sources.jdbc import scan_jdbc
from tidewater.sources.messages import read_messages, stream_messages, stream_table_tail

__all__ = ["read_table", "scan_csv", "scan_csv_raw", "scan_json_inferred",
           "scan_numbered_lines", "scan_parquet", "scan_text", "scan_jdbc", "read_messages",
           "stream_messages", "stream_table_tail"]
