"""Vectorized Arrow UDFs that wrap the HTML extraction helpers."""

from collections.abc import Callable
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from factorpanel.functions import markup

# Pickle the module with each UDF so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Results use far more memory as Python objects than in Arrow, so convert them in small batches.
PAGE_BATCH_SIZE = 64


def extract(
    extractor: Callable[[str], object], column: str, result_type: str
) -> Column:
    """Apply a :mod:`markup` extractor to each value of ``column``, preserving nulls."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def extract_markup(texts: pa.Array) -> pa.Array:
        # Deduplicate within the batch so repeated pages, such as error pages, are parsed once.
        encoded = texts.dictionary_encode()
        results = (extractor(text.as_py()) for text in encoded.dictionary)
        chunks = [
            pa.array(batch, arrow_type) for batch in batched(results, PAGE_BATCH_SIZE)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)]).take(
            encoded.indices
        )

    return F.arrow_udf(extract_markup, spark_type)(column)
