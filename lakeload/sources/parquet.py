"""Reading parts of a partitioned Parquet dataset.

Partition columns are taken from the folder names under a declared schema, never inferred, so a
value such as ``083051`` or ``2024-01-05`` stays text. Sub-paths and globs become predicates on the
partition columns of the whole dataset, and Spark prunes its partitions by them. Folder names therefore
never pass through the driver program one by one, an entry that matches nothing selects nothing, and a
row that two entries match is read once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_GLOB = re.compile(r"\\.|\[[!^]?[^]]*\]|[*?{},]|[^\\\[*?{},]+", re.DOTALL)


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def glob_pattern(glob: str) -> str:
    """A file-system glob (``*``, ``?``, ``[a-c]``, ``[^a]``, ``{a,b}``) as a regular expression for whole texts."""
    out, depth = [], 0
    for token in _GLOB.findall(glob):
        if token in "*?":
            out.append({"*": ".*", "?": "."}[token])
        elif token == "{":
            out.append("(?:")
            depth += 1
        elif token == "}" and depth:
            out.append(")")
            depth -= 1
        elif token == "," and depth:
            out.append("|")
        elif token[0] == "[" and len(token) > 2:
            out.append("[^" + token[2:] if token[1] in "!^" else token)
        else:
            out.append(re.escape(token[1:] if token[0] == "\\" and len(token) > 1 else token))
    return "(?s)^" + "".join(out) + "$"


def partition_predicate(entries: Sequence[str]) -> Column:
    """Rows in any of the partitions ``col=value/col2=value2`` that ``entries`` name, exactly or by globs.

    An entry may stop above the last partition column; an empty one selects every row.
    """
    exact: dict[tuple[str, ...], set[str]] = {}
    found = [F.lit(False)]
    for entry in entries:
        parts = [segment.partition("=") for segment in entry.strip("/").split("/") if segment and segment != "*"]
        if any(not equals for _, equals, _ in parts):
            raise ValueError(f"not a partition: {entry}")
        columns = tuple(column for column, _, _ in parts)
        if any(set(value) & set("*?[{\\") for _, _, value in parts):
            texts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_FOLDER)) for c in columns]
            found.append(reduce(and_, [text.rlike(glob_pattern(unquote(value))) for text, (_, _, value) in zip(texts, parts)]))
        else:
            exact.setdefault(columns, set()).add("/".join(unquote(value) for _, _, value in parts))
    for columns, values in exact.items():
        texts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_FOLDER)) for c in columns]
        found.append(F.concat_ws("/", *texts).isin(sorted(values)) if columns else F.lit(True))
    return reduce(or_, found)


def read_partitions(spark: SparkSession, base_path: str, entries: Sequence[str], schema: T.StructType) -> DataFrame:
    """Rows in the partitions of the dataset at ``base_path`` that ``entries`` name (:func:`partition_predicate`)."""
    if not _exists(spark, base_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(base_path).where(partition_predicate(entries))


def read_partition(spark: SparkSession, base_path: str, sub_path: str, schema: T.StructType) -> DataFrame:
    """Rows of one partition sub-path, partition columns included; missing gives an empty frame.

    Only this folder is listed.
    """
    path = f"{base_path.rstrip('/')}/{sub_path.strip('/')}"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base_path).parquet(path)
