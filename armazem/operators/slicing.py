"""Detect hot keys that are too large for one window partition and compute their split points.

Sampling only affects how work is distributed. Results are the same for any choice of split points.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from armazem.schemas import to_ddl, quote_name, quote_text

SplitPoints = list[dict[str, str | None]]

SLICE_ROWS_SETTING = "spark.armazem.sliceRows"
DEFAULT_SLICE_ROWS = 200_000
MAX_SPLIT_POINTS = 16_384

_SAMPLES_PER_SLICE = 32


def find_split_points(df: DataFrame, key: str, order: Sequence[str]) -> SplitPoints:
    """Return ascending (key, order) split points, as strings, that divide hot keys into even slices.

    Each slice has about ``spark.armazem.sliceRows`` rows, or more if needed to stay within
    ``MAX_SPLIT_POINTS``. Keys that fit in one slice are not split.
    """
    columns = [key, *order]
    total_rows = df.count()
    target_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    slice_rows = max(target_rows, -(-total_rows // MAX_SPLIT_POINTS))
    if total_rows <= slice_rows:
        return []
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    split_points = (
        df.select(*columns)
        .filter(F.col(key).isNotNull())
        .sample(step / slice_rows, seed=0)
        .withColumn(
            "_position", F.row_number().over(Window.partitionBy(key).orderBy(*columns))
        )
        .filter(F.col("_position") % step == 0)
        .orderBy(*columns)
        .limit(MAX_SPLIT_POINTS)
        .select(*[F.col(name).cast("string") for name in columns])
    )
    return [point.asDict() for point in split_points.collect()]


def has_split_points(df: DataFrame, key: str, split_points: SplitPoints) -> Column:
    """Return a predicate matching rows whose key has split points, i.e. is a hot key."""
    key_type = df.schema[key].dataType.simpleString()
    hot_keys = sorted(
        {f"CAST({quote_text(point[key])} AS {key_type})" for point in split_points}
    )
    return F.expr(f"{quote_name(key)} IN ({', '.join(hot_keys)})")


def slice_number(df: DataFrame, split_points: SplitPoints) -> Column:
    """Return the number of split points at or before each row, using binary search."""
    columns = list(split_points[0])
    parsed = F.from_json(
        F.lit(json.dumps(split_points)),
        f"array<struct<{to_ddl(dict.fromkeys(columns, 'string'))}>>",
    )
    bounds = parsed.cast(ArrayType(df.select(*columns).schema.toNullable()))
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(split_points).bit_length()))]
    )

    def advance(offset: Column, stride: Column) -> Column:
        can_advance = F.get(bounds, offset + stride - 1) <= F.struct(*columns)
        return F.when(can_advance, offset + stride).otherwise(offset)

    return F.aggregate(strides, F.lit(0), advance)
