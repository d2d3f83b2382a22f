"""Display names of symbols: the current name, and the JSON array file format.

Names are kept exactly as stored (white space, Unicode form, NULL); symbols
are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pastcast.udf_shipping import ship_by_value

ship_by_value(__name__)


def current_names(name_records: DataFrame) -> DataFrame:
    """One row per symbol: the name of its record with the greatest updated_at."""
    w = Window.partitionBy("symb").orderBy(F.col("updated_at").desc())
    return (
        name_records.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("symb", "name")
    )


def _array_pieces(batches):
    """Turn batches of JSON object texts into the pieces of one JSON array."""
    import pandas as pd

    first = True
    for pdf in batches:
        if pdf.empty:
            continue
        pieces = ("," + pdf["obj"]).tolist()
        if first:
            pieces[0] = "[" + pieces[0][1:]
            first = False
        yield pd.DataFrame({"value": pieces})
    yield pd.DataFrame({"value": ["[]" if first else "]"]})


def write_names_json_array(names: DataFrame, path: str) -> None:
    """Write (symb, name) rows as one UTF-8 file holding a single-line JSON array.

    The format is one file, so one task writes it, streaming its rows batch
    by batch; nothing is collected.  Pieces are joined by a space, which JSON
    ignores, so the array stays on one line.  NULL names are written as JSON
    null and read back as NULL.
    """
    objs = names.select(F.to_json(F.struct("symb", "name"), {"ignoreNullFields": "false"}).alias("obj"))
    pieces = objs.coalesce(1).mapInPandas(_array_pieces, "value string")
    pieces.write.option("lineSep", " ").option("encoding", "UTF-8").text(path)


def read_names_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array file of {symb, name} objects: one row per element."""
    return spark.read.option("multiLine", "true").option("encoding", "UTF-8").schema(
        "symb string, name string"
    ).json(path)
