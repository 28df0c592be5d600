"""Column renaming, projection and schema alignment."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions.cells import WHITE_SPACE
from homeledger.functions.quoting import identifier, literals

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def header_name(text: str) -> str:
    """Lowercase a column name and strip byte-order marks and surrounding whitespace."""
    return text.replace(BYTE_ORDER_MARK, "").strip(WHITE_SPACE).lower()


def normalize_headers(frame: DataFrame) -> DataFrame:
    """Normalize every column name with ``header_name``."""
    names = [header_name(name) for name in frame.columns]
    return frame if names == frame.columns else frame.toDF(*names)


def rename_columns(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(frame.columns):
        raise ValueError(
            f"Expected the {len(names)} columns {list(names)}, found {frame.columns}"
        )
    return frame.toDF(*names)


def restore_feed_names(frame: DataFrame) -> DataFrame:
    """Restore the source feed's mixed-case column names."""
    return frame.toDF(*(schema.FEED_NAMES.get(name, name) for name in frame.columns))


def project(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order, adding missing ones as null string columns."""
    existing_columns = set(frame.columns)
    return frame.selectExpr(
        *(
            (
                identifier(name)
                if name in existing_columns
                else f"string(NULL) AS {identifier(name)}"
            )
            for name in names
        )
    )


def project_sold(frame: DataFrame) -> DataFrame:
    """Conform records to the 79 fields of a sold extract."""
    return project(frame, schema.SOLD_FIELDS)


def project_listings(frame: DataFrame) -> DataFrame:
    """Conform records to the 70 fields of a listings extract."""
    return project(frame, schema.LISTING_FIELDS)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping first-seen column order and filling missing columns with nulls."""
    return reduce(append_month, frames)


def append_month(history: DataFrame, extract: DataFrame) -> DataFrame:
    """Append an extract to the history, keeping columns that exist on only one side."""
    return history.unionByName(extract, allowMissingColumns=True)


def unpivot_columns(
    frame: DataFrame, names: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type into rows of ``id_columns``, ``field`` (the column index) and ``value``.

    A single expression over the unpivoted rows compiles and runs faster than one expression per column.
    """
    values = ", ".join(map(identifier, names))
    return frame.selectExpr(
        *map(identifier, id_columns), f"posexplode(array({values})) AS (field, value)"
    )


def field_name(names: Sequence[str]) -> Column:
    """Map the ``field`` index produced by ``unpivot_columns`` to its ``column_name``."""
    return F.expr(f"get(array({literals(names)}), field)").alias("column_name")
