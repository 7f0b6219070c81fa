"""Load delimited text files by their contract, and set aside the records that do not fit it."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions.rules import parsed_date
from qualis.functions.text import col
from qualis.session import StoredTable, unused_name

# What the reader gives for a quoted empty field, to tell it from an unquoted one, which is NULL.
EMPTY = "\0empty\0"
# Text is taken as it stands: quotes are doubled, and outer spaces and line breaks belong to the value.
TEXT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": EMPTY,
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class LoadedFiles:
    """What a load stored: accepted records, rejected ones, and the counts of both per file."""

    root: str

    def accepted(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(os.path.join(self.root, "accepted"))

    def rejected(self, spark: SparkSession) -> DataFrame:
        """``file``, ``reasons`` and the record's ``values`` as text, by column name."""
        return spark.read.parquet(os.path.join(self.root, "rejected"))

    def report(self, spark: SparkSession) -> DataFrame:
        """``file``, ``accepted`` and ``rejected``."""
        return spark.read.parquet(os.path.join(self.root, "report"))


def _typed(value: Column, kind: str, pattern: str | None) -> Column:
    return parsed_date(value, pattern) if pattern else value if kind == "string" else value.try_cast(kind)


def load_by_contract(spark: SparkSession, files: str, columns: list[tuple[str, str]], root: str,
                     date_patterns: dict[str, str] | None = None, delimiter: str = ",") -> LoadedFiles:
    """Load ``files`` (a path or pattern) into Parquet tables below the new folder ``root``.

    ``columns`` are the contract's names and types; ``date_patterns`` says how dates of some columns are
    written.  Columns are matched by the files' headers, which must agree.  A declared column that the
    files lack is NULL, and further columns are not loaded.  A record is rejected when a value that is
    not NULL cannot be read as its declared type, or when it has more or fewer fields than the header;
    ``reasons`` names the columns, or ``fields``.  The text is parsed once: all outputs come from a
    columnar copy, which is removed at the end.
    """
    patterns = date_patterns or {}
    names = spark.read.options(**TEXT_OPTIONS, sep=delimiter).csv(files).columns
    broken = unused_name(names, "broken")
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in [*names, broken])
    text = spark.read.schema(schema).options(
        **TEXT_OPTIONS, sep=delimiter, enforceSchema="false", columnNameOfCorruptRecord=broken).csv(files)
    text = text.withColumns({name: F.when(col(name) == EMPTY, "").otherwise(col(name)) for name in names})
    held = [(name, kind) for name, kind in columns if name in names]
    unfit = [F.when(col(name).isNotNull() & _typed(col(name), kind, patterns.get(name)).isNull(), F.lit(name))
             for name, kind in held]
    reasons = F.when(col(broken).isNotNull(), F.array(F.lit("fields"))).otherwise(F.array_compact(F.array(*unfit)))
    file, why = unused_name(names, "file"), unused_name(names, "reasons")
    parsed = StoredTable(text.select("*", F.col("_metadata.file_path").alias(file), reasons.alias(why)), "parsed")
    loaded = LoadedFiles(root)
    try:
        records = parsed.read()
        good = F.size(why) == 0
        records.where(good).select(*[
            (_typed(col(name), kind, patterns.get(name)) if name in names else F.lit(None)).cast(kind).alias(name)
            for name, kind in columns]).write.parquet(os.path.join(root, "accepted"))
        values = F.map_from_arrays(F.array(*map(F.lit, [*names, "record"])), F.array(*map(col, [*names, broken])))
        records.where(~good).select(F.col(file).alias("file"), F.col(why).alias("reasons"), values.alias("values")
                                    ).write.parquet(os.path.join(root, "rejected"))
        records.groupBy(F.col(file).alias("file")).agg(
            F.count_if(good).alias("accepted"), F.count_if(~good).alias("rejected")
        ).write.parquet(os.path.join(root, "report"))
    finally:
        parsed.remove()
    return loaded
