"""Header CSV export and re-import that round-trips text exactly.

Text may hold quotes, commas, tabs and line breaks, and empty text must stay
distinct from null. On write, empty text is quoted (``""``) and null is an
empty field; nothing is trimmed. On read, a declared schema is used, quoted
empty fields come back as empty text, and the common null spellings of CSV
exports are turned into null before any column is typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spellings that CSV readers commonly treat as a missing value.
NULL_SPELLINGS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as UTF-8 header CSV with no index column.

    Doubles are written as text first so that they keep every digit.
    """
    out = df.select(
        [
            (F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name))
            for f in df.schema.fields
        ]
    )
    (
        out.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_spellings: tuple[str, ...] = NULL_SPELLINGS,
    multi_line: bool = True,
) -> DataFrame:
    """Read header CSV with a declared schema.

    Every column is read as text, the null spellings are nulled, and then the
    declared types are applied. ``multi_line`` allows quoted line breaks; it
    makes each file a single split, so turn it off for line-clean exports.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("nullValue", "\u0000never\u0000")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .schema(text_schema)
        .csv(path)
    )
    spell = [s for s in null_spellings if s != ""]
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            # Quoted empty text is kept; an unquoted empty field is null.
            typed = F.when(~c.isin(spell), c)
        else:
            text = F.when(~c.isin(spell) & (c != F.lit("")), c)
            typed = text.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
    return raw.select(cols)
