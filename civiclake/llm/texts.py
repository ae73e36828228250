"""Helpers for processing text on executors in size-bounded Arrow batches."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ")
    for byte in range(256)
)
# Latin-1 symbols, general punctuation, and CJK spaces and punctuation.
_OTHER_PUNCTUATION = re.compile(
    "[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003\uff01\uff0c\uff1f]"
)


def split_words(text: str) -> list[bytes]:
    """Split text into UTF-8 runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.encode().translate(_WORD_BYTE_TABLE).split()


def split_normalised_words(text: str) -> list[bytes]:
    """Like ``split_words``, but also lowercase non-ASCII and strip common Unicode punctuation."""
    return split_words(
        text if text.isascii() else _OTHER_PUNCTUATION.sub(" ", text.lower())
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size suited to wide rows.

    With long texts, Spark's default batches use hundreds of megabytes of off-heap memory, so this
    sets a smaller batch size on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[str], tuple], result_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``result_ddl``, computed by ``func`` from each text."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_type = pa.struct(to_arrow_schema(result_schema))

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            results = pa.array(list(map(func, batch["text"].to_pylist())), arrow_type)
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *results.flatten()],
                [*passthrough.schema.names, *result_schema.names],
            )

    return map_batches(
        df, transform_batches, StructType([*df.drop("text").schema, *result_schema])
    )
