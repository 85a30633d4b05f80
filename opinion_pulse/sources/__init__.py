"""Readers with declared schemas, stream sources and table sinks."""

from opinion_pulse.sources.corpus import read_text_csv, write_text_csv
from opinion_pulse.sources.sinks import (
    append_table,
    compact_output,
    overwrite_partitions,
    read_back,
    write_table,
)
from opinion_pulse.sources.streams import read_line_stream, read_posts
from opinion_pulse.sources.tables import read_table, stream_table, table_path

__all__ = [
    "append_table",
    "compact_output",
    "read_line_stream",
    "read_posts",
    "overwrite_partitions",
    "read_back",
    "read_table",
    "read_text_csv",
    "stream_table",
    "table_path",
    "write_table",
    "write_text_csv",
]
