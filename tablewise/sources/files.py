"""Comma-separated text and JSON sinks built on Spark's own writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.expressions import qcol
from tablewise.functions.types import kind


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns the CSV writer cannot hold (binary, arrays, maps) become text."""
    out = []
    for f in df.schema.fields:
        k = kind(f.dataType)
        if k == "binary":
            out.append(F.base64(qcol(f.name)).alias(f.name))
        elif k == "other":
            out.append(F.to_json(qcol(f.name)).alias(f.name))
        else:
            out.append(qcol(f.name))
    return df.select(*out)


#: Options under which a written file reads back as the same values: blanks
#: stay, an empty text is quoted and a null is not, times keep microseconds.
LOSSLESS = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header line of the column names, fields with commas, quotes or line
    breaks quoted with doubled quotes, nulls as empty fields, no index."""
    csv_ready(df).write.mode(mode).options(**LOSSLESS, escapeQuotes=True, lineSep="\n").csv(path)


def read_csv_back(spark, path: str, schema) -> DataFrame:
    """Read files written by :func:`write_csv` with a known schema."""
    # An empty field without quotes takes the null mark, which no text equals.
    marks = {"emptyValue": "", "nullValue": "\0"}
    return spark.read.options(**LOSSLESS | marks, multiLine=True).schema(schema).csv(path)
