"""The wide daily panel: one column per series, rows ordered by ``row_no``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.positions import dense_positions, numeric_bucket
from tessera.sources.tables import read_table


# A panel row holds a value of every series, so a range of rows is kept short.
ROWS_PER_RANGE = 1024


def read_panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_wide")


def series_columns(panel: DataFrame) -> list[str]:
    """Names of the panel's series in table order: every column but ``row_no``."""
    return [c for c in panel.columns if c != "row_no"]


def nan_to_null(col: str):
    return F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def value_array(columns: Sequence[str]):
    """All series columns of a panel row as one ``array<double>`` (one expression, built in one call)."""
    return F.expr("array(" + ", ".join(f"CAST({_quoted(c)} AS DOUBLE)" for c in columns) + ")")


def with_positions(panel: DataFrame, total: str | None = None) -> DataFrame:
    """Add the dense 0-based panel position ``r`` of every row by ``row_no``.

    Numbering runs over ranges of row_no with running offsets, so no single
    task sees the whole panel.  The ranges follow the table's own span: about
    ``ROWS_PER_RANGE`` rows in each, however far apart the numbers lie.  With
    ``total`` the panel's row count is added under that name.
    """
    low, high, n = panel.agg(F.min("row_no"), F.max("row_no"), F.count("row_no")).first()
    width = max(1, (high - low + 1) * ROWS_PER_RANGE // n) if n else 1
    return dense_positions(panel, [], ["row_no"], numeric_bucket("row_no", width), out="r", total=total)


def positioned_cells(panel: DataFrame, columns: Sequence[str], total: str | None = None) -> DataFrame:
    """(row_no, r, j, value[, total]): one row per panel row and column index ``j`` (0-based), NaN as null.

    The panel's columns travel as one array through the numbering shuffle and
    are exploded afterwards: a generator over one array stays in generated
    code, where a 250-way unpivot would not.
    """
    rows = with_positions(panel.select("row_no", value_array(columns).alias("_vals")), total)
    extra = [total] if total else []
    return rows.select("row_no", "r", *extra, F.posexplode("_vals").alias("j", "value")).select(
        "row_no", "r", "j", F.nanvl("value", F.lit(None).cast("double")).alias("value"), *extra)


def unpivot(panel: DataFrame, total: str | None = None) -> DataFrame:
    """Long table (series_id, t, row_no, value[, total]); NaN becomes null, nulls kept."""
    columns = series_columns(panel)
    names = F.expr("array(" + ", ".join("'" + c.replace("'", "\\'") + "'" for c in columns) + ")")
    cells = positioned_cells(panel, columns, total)
    return cells.select(F.element_at(names, F.col("j") + 1).alias("series_id"),
                        F.col("r").alias("t"), "row_no", "value", *([total] if total else []))


def trimmed(long: DataFrame, head: int, tail: int) -> DataFrame:
    """Drop ``head`` first and ``tail`` last panel rows; positions restart at 0.

    ``long`` must carry the panel size ``n_rows``.
    """
    return (
        long.where((F.col("t") >= head) & (F.col("t") < F.col("n_rows") - tail))
        .withColumn("t", F.col("t") - head)
        .withColumn("n_rows", F.col("n_rows") - head - tail)
    )


def dense_values(long: DataFrame, total: str | None = None) -> DataFrame:
    """Drop null values and renumber each series 0..n-1 (keeps order).

    With ``total`` each row also carries its series' value count.
    """
    present = long.where(F.col("value").isNotNull())
    return dense_positions(present.drop("t").withColumnRenamed("row_no", "_row"),
                           ["series_id"], ["_row"], numeric_bucket("_row"), out="t",
                           total=total).withColumnRenamed("_row", "row_no")
