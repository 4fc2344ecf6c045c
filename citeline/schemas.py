"""Schemas of the inputs and of the typed intermediates."""

from pyspark.sql import types as T

# The 23 columns of the patent grant file, in file order.
PATENT_COLUMNS = [
    "patent", "gyear", "gdate", "appyear", "country", "postate", "assignee", "asscode",
    "claims", "nclass", "cat", "subcat", "cmade", "creceive", "ratiocit", "general",
    "original", "fwdaplag", "bckgtlag", "selfctub", "selfctlb", "secdupbd", "secdlwbd",
]

PATENT_RECORDS = T.StructType([
    T.StructField("patent", T.LongType()),
    T.StructField("gyear", T.IntegerType()),
    T.StructField("gdate", T.IntegerType()),
    T.StructField("appyear", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("postate", T.StringType()),
    T.StructField("assignee", T.LongType()),
    T.StructField("asscode", T.IntegerType()),
    T.StructField("claims", T.StringType()),
    T.StructField("nclass", T.StringType()),
    T.StructField("cat", T.IntegerType()),
    T.StructField("subcat", T.IntegerType()),
    T.StructField("cmade", T.IntegerType()),
    T.StructField("creceive", T.IntegerType()),
] + [T.StructField(c, T.DoubleType()) for c in PATENT_COLUMNS[14:]])

CITE_EDGES = T.StructType([
    T.StructField("citing", T.LongType()),
    T.StructField("cited", T.LongType()),
])

# Raw text files kept as (file, line number, line) rows.
NUMBERED_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

COUNTRY_NAMES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("name", T.StringType()),
])

RAW_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

KEY_VALUE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLE_SCHEMAS = {
    "patent_records": PATENT_RECORDS,
    "cite_edges": CITE_EDGES,
    "cite_delivery_lines": NUMBERED_LINES,
    "cited_by_lines": NUMBERED_LINES,
    "book_lines": NUMBERED_LINES,
    "country_names": COUNTRY_NAMES,
    "raw_files": RAW_FILES,
}
