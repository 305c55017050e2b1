"""Tests for the ratio, statement and price stores."""

from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorpanel.functions.names import storage_name
from factorpanel.functions.numbers import to_decimal_amount
from factorpanel.plans.catalog import load_reference_sql
from factorpanel.sources.tables import read_table
from tests.helpers import (
    INF,
    NAN,
    fetch_time,
)
from tests.samples import make_ratio_facts


def make_out_of_order_batches(facts_df):
    """Return two out-of-order batches of complete downloads, followed by a replay of the first."""
    return [
        facts_df.filter(F.pmod(F.hash("ticker", "fetched_at"), 2) == bucket)
        for bucket in (1, 0, 1)
    ]


def test_storage_name_normalizes_labels(spark):
    names = {
        "Free Cash Flow/Sales %": "free_cash_flow_per_sales_percent",
        "R&D": "r_and_d",
    }
    names |= {" Café  costs (2) ": "caf_costs_2", "***": ""}
    labels_df = spark.createDataFrame(pa.table({"label": list(names)}))
    assert dict(labels_df.select("label", storage_name("label")).collect()) == names


def test_amounts_are_rounded_from_shortest_decimal_repr(spark):
    def to_expected_amount(value: float) -> Decimal | None:
        is_in_range = abs(value) < 1e15
        return (
            Decimal(repr(value)).quantize(Decimal("1e-5"), ROUND_HALF_UP)
            if is_in_range
            else None
        )

    rng = Random(8)
    values = [
        0.015625,
        -0.000005,
        1.000005,
        999999999999999.9,
        1e15,
        1e300,
        5e-324,
        NAN,
        -INF,
    ]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 16), 6) for _ in range(20_000)
    ]
    input_df = spark.createDataFrame(pa.table({"value": values}))
    for value, amount in input_df.select(
        "value", to_decimal_amount(F.col("value"))
    ).collect():
        assert amount == to_expected_amount(value), value
