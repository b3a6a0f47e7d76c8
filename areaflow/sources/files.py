"""Readers of the raw files: the district CSV, wide monthly report CSVs and XML answer files.

They turn files into the same rows the jobs read from landed tables, so a folder of
downloaded files and a landed table go through one code path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.functions.text import clean_text
from areaflow.operators.columns import require_columns

# Header names of the district CSV and the column each becomes.
DISTRICT_CSV_COLUMNS = {"District": "district", "Code": "code"}


def read_district_csv(spark: SparkSession, path: str) -> DataFrame:
    """District CSV files (header ``District,Code``; CRLF or LF) as (district, code) text.

    Every value stays text as written, so codes keep their leading characters. Extra
    columns are allowed; a file without both header names fails while planning.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8").csv(path)
    require_columns(raw, list(DISTRICT_CSV_COLUMNS))
    return raw.withColumnsRenamed(DISTRICT_CSV_COLUMNS).select("district", "code")


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Wide report CSV files as (file_name, line_no, line), one row per text line.

    Line numbers count from 1 within each file, so each file is read whole by one
    task. Such a report is small (a header, a units line, a subtotal line and one
    line per district); many reports spread over many tasks. CRLF and LF both end a
    line, and a final newline adds no empty line. The text is kept exactly, byte-order
    mark included (the report parser drops it).
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.decode("content", "UTF-8").alias("text"))
    body = F.regexp_replace("text", r"\r?\n\z", "")
    lines = files.select("file_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("_i", "line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def read_xml_items(spark: SparkSession, path: str, tags: dict[str, str], row_tag: str = "item") -> DataFrame:
    """XML answer files as one row per ``row_tag`` element, with the whitelisted tags as text.

    ``tags`` maps element names to column names. The reader is given the schema, so it
    reads only those elements and infers nothing. Values are cleaned as items of
    landed answers are: white space stripped, and empty, blank or absent tags NULL.
    """
    schema = ", ".join(f"`{t}` STRING" for t in tags)
    items = (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
             .schema(schema).load(path))
    return items.select(F.col("_metadata.file_name").alias("file_name"),
                        *[clean_text(F.col(f"`{t}`")).alias(c) for t, c in tags.items()])
