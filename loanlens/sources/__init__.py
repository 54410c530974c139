"""Readers and writers: star tables, raw loan exports and CSV files."""

from loanlens.sources.tables import (
    read_star_csv, read_table, read_tables, write_csv, write_table,
)
from loanlens.sources.export import read_loan_export, read_raw_csv, read_raw_loans, select_required

__all__ = ["read_star_csv", "read_table", "read_tables", "write_csv", "write_table",
           "read_loan_export", "read_raw_csv", "read_raw_loans", "select_required"]
