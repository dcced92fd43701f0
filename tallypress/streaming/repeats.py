"""Deduplicate a log stream using compact state, no matter how late duplicates arrive."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tallypress.functions.times import epoch_micros, from_epoch_micros

_BLOCK_BITS = 16


def deduplicate_stream(log: DataFrame, before_aggregate: bool = False) -> DataFrame:
    """Deduplicate a stream by ``seq``. Numeric columns must not contain nulls.

    ``dropDuplicates`` without a watermark keeps one state row per request indefinitely. This keeps
    one compressed bitmap of at most 8 KB per block of 65,536 consecutive ``seq`` values.

    Set ``before_aggregate`` if the stream is aggregated downstream, as Spark then needs append mode.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_block(block_key, pdf_iter, state):
        seen = np.zeros(1 << _BLOCK_BITS, bool)
        if state.exists:
            seen[:] = np.unpackbits(
                np.frombuffer(zlib.decompress(state.get[0]), np.uint8)
            )
        for pdf in pdf_iter:
            offsets, first_indices = np.unique(
                pdf["seq"].to_numpy() % len(seen), return_index=True
            )
            new_rows = pdf.iloc[first_indices[~seen[offsets]]]
            seen[offsets] = True
            yield new_rows.drop(columns="_block")
        state.update((zlib.compress(np.packbits(seen)),))

    # Pass timestamps as epoch microseconds, since pandas supports only a limited range of years.
    timestamp_cols = [name for name, dtype in log.dtypes if dtype == "timestamp_ntz"]
    encoded_df = log.withColumns({name: epoch_micros(name) for name in timestamp_cols})
    output_mode = "append" if before_aggregate else "update"
    return (
        encoded_df.withColumn("_block", F.shiftright("seq", _BLOCK_BITS))
        .groupBy("_block")
        .applyInPandasWithState(
            deduplicate_block,
            encoded_df.schema,
            "seen binary",
            output_mode,
            GroupStateTimeout.NoTimeout,
        )
        .withColumns({name: from_epoch_micros(F.col(name)) for name in timestamp_cols})
    )
