"""Readers and writers.

Files are read with Spark's own data sources (text, CSV, Parquet, binary
files); gzip and bzip2 are decoded by the codecs Spark ships.  SequenceFiles
have no DataFrame source, so they go through the RDD API at the edge only.
"""

from citeline.sources.blobs import file_checksums, read_binary_files, slice_bytes
from citeline.sources.files import output_exists, publish_dir
from citeline.sources.sequencefile import read_sequencefile, write_sequencefile
from citeline.sources.tables import load_table, read_table

__all__ = [
    "file_checksums",
    "load_table",
    "output_exists",
    "publish_dir",
    "read_binary_files",
    "read_sequencefile",
    "read_table",
    "slice_bytes",
    "write_sequencefile",
]
