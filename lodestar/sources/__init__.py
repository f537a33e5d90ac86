"""Readers and writers: Parquet tables, text lines, link files, labelled
documents, tab-separated text and integer-list storage."""

from lodestar.sources.documents import parse_labelled_documents, quarantine_labelled_lines
from lodestar.sources.edges import drop_comments, parse_edges, parse_signed_edges, quarantine_link_lines
from lodestar.sources.tables import read_table
from lodestar.sources.tsv import read_tsv, tsv_writable, write_tsv, write_tuples

__all__ = [
    "drop_comments",
    "parse_edges",
    "parse_labelled_documents",
    "parse_signed_edges",
    "quarantine_labelled_lines",
    "quarantine_link_lines",
    "read_table",
    "read_tsv",
    "tsv_writable",
    "write_tsv",
    "write_tuples",
]
