"""DataFrame and column helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.session import new_scratch_path

# Number of salt buckets per join key.
NUM_SALTS = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda uses it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_identity(key: str, text: str) -> Column:
    """Build a document ID struct that sorts by key (nulls last), then by text hash."""
    is_null_key = F.col(key).isNull().alias("unnamed")
    return F.struct(
        is_null_key, F.col(key).alias("key"), F.xxhash64(text).alias("hash")
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``temp_cols``."""
    return df.select(
        F.struct("*").alias("row"), *(v.alias(k) for k, v in temp_cols.items())
    )


def unpacked(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``packed`` and add ``result_cols``, replacing input columns of the same name."""
    columns = {
        name.lower() if name.lower() in result_cols else name: F.col("row").getField(
            name
        )
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(value.alias(name) for name, value in (columns | result_cols).items())
    )


def with_salt(df: DataFrame, *hash_cols: Column | str) -> DataFrame:
    """Add a ``salt`` column to distribute the rows of a hot key across tasks."""
    return df.withColumn("salt", F.pmod(F.hash(*hash_cols), F.lit(NUM_SALTS)))


def aggregate_salted(
    salted_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate salted rows by key, recording each key's salt values in ``salts``."""
    # Unlike collect_set, bitmasks keep the aggregation in codegen and avoid sorts.
    masks = (
        f"bit_or(if(salt DIV 64 = {n}, shiftleft(1L, salt), 0))"
        for n in range(NUM_SALTS // 64)
    )
    salts = f"struct(min(salt) AS low, max(salt) AS high, array({', '.join(masks)}) AS masks)"
    return salted_df.groupBy(*keys).agg(F.expr(salts).alias("salts"), *aggregates)


def join_salted(
    salted_df: DataFrame, agg_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join salted rows to an ``aggregate_salted`` result on ``keys`` and the salt."""
    replicated_df = (
        agg_df.withColumn("salt", F.explode(F.sequence("salts.low", "salts.high")))
        .filter("bit_get(salts.masks[int(salt DIV 64)], salt % 64) = 1")
        .drop("salts")
    )
    return salted_df.join(replicated_df, [*keys, "salt"])
