"""Parse ratio exports: text payloads with twelve CSV sections under headings.

Each export is split, cast and validated within its own row using array functions. This avoids
Python UDFs and shuffles, supports streaming, and isolates malformed exports from valid ones.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.arrays import drop_first
from factorpanel.functions.numbers import parse_number
from factorpanel.functions.periods import parse_month_end, add_years_to_month_end
from factorpanel.functions.text import (
    csv_cells,
    extract_matches,
    replace_literal,
    stripped,
)
from factorpanel.runtime import collect_bounded, spread
from factorpanel.sources.tables import DOWNLOAD_KEY

# Maps each section number to load to its expected heading and output section name.
type Layout = dict[int, tuple[str, str]]

SECTIONS_PER_EXPORT = 12
MAX_LAYOUT_SECTIONS = 1_000

# A line with at least five commas is a data row; any other non-blank line is a heading.
_DATA_ROW_PATTERN = r"(?:[^,\n]*+,){5}"
_HEADING_BOUNDARY_PATTERN = rf"\n(?=[^\n])(?!{_DATA_ROW_PATTERN})"
_CONTIGUOUS_ROWS_PATTERN = r"\n([^\n]++(?:\n[^\n]++)*+)"
_PERIOD_HEADER_PATTERN = r"\A\d{4}-\d{2}\z"
_LABEL_CURRENCY_PATTERN = r" ([A-Z]+) Mil\z"


def read_layout(layout_df: DataFrame) -> Layout:
    """Collect the small ``ratio_layout`` configuration table into a dict."""
    rows = collect_bounded(
        layout_df, "sections in the ratio layout", MAX_LAYOUT_SECTIONS
    )
    return {row.section_no: (row.heading, row.section_name) for row in rows}


def _split_heading_block(block: Column) -> Column:
    """Split a heading and the lines below it into one section per group of contiguous rows."""
    return F.transform(
        extract_matches(block, _CONTIGUOUS_ROWS_PATTERN, 1),
        lambda section_text: F.struct(
            F.substring_index(block, "\n", 1).alias("heading"),
            F.transform(F.split(section_text, "\n"), csv_cells).alias("rows"),
        ),
    )


def _with_sections(payloads: DataFrame) -> DataFrame:
    """Add ``text`` (each line stripped and prefixed with a newline) and its ``sections``."""
    lines = F.transform(F.split("body", "\n"), stripped)
    heading_blocks = drop_first(F.split("text", _HEADING_BOUNDARY_PATTERN))
    return payloads.withColumn(
        "text", F.concat(F.lit("\n"), F.array_join(lines, "\n"))
    ).withColumn(
        "sections", F.flatten(F.transform(heading_blocks, _split_heading_block))
    )


def extract_export_cells(payloads: DataFrame) -> DataFrame:
    """Return every export cell as unvalidated text, indexed by section, row and cell."""
    return (
        _with_sections(spread(payloads))
        .dropDuplicates(DOWNLOAD_KEY)
        .select(*DOWNLOAD_KEY, F.posexplode("sections").alias("section_no", "section"))
        .select("*", F.posexplode("section.rows").alias("row_no", "cells"))
        .select("*", F.posexplode("cells").alias("cell_no", "cell_text"))
        .select(
            *DOWNLOAD_KEY,
            "section_no",
            "section.heading",
            "row_no",
            "cell_no",
            "cell_text",
        )
    )


def _parse_amount(cell: Column) -> Column:
    """Parse a number: null if blank, NaN if invalid. Try the raw cell first; few need cleaning."""
    cleaned = stripped(replace_literal(cell, ","))
    return F.coalesce(
        parse_number(cell), F.when(cleaned != "", parse_number(cleaned, math.nan))
    )


def _parse_line(cells: Column) -> Column:
    amounts = F.transform(drop_first(cells), _parse_amount)
    return F.struct(cells[0].alias("label"), amounts.alias("amounts"))


def _is_data_row(cells: Column, row_no: Column) -> Column:
    return (
        (row_no > 0)
        | (F.size(cells) < 2)
        | ~F.get(cells, 1).rlike(_PERIOD_HEADER_PATTERN)
    )


def _select_layout_sections(layout: Layout) -> Column:
    """Return the parsed, non-empty sections whose position and heading match the layout."""

    def parse_section(section: Column, section_no: Column) -> Column:
        name = F.when(F.lit(False), "")
        for position, (heading, section_name) in layout.items():
            name = name.when(
                (section_no == position) & (section.heading == heading), section_name
            )
        return F.struct(
            section_no.alias("section_no"),
            name.alias("section_name"),
            (F.array_max(F.transform(section.rows, F.size)) - 1).alias("periods"),
            F.transform(F.filter(section.rows, _is_data_row), _parse_line).alias(
                "lines"
            ),
        )

    return F.filter(
        F.transform("sections", parse_section),
        lambda section: section.section_name.isNotNull() & (F.size(section.lines) > 0),
    )


def _first_validation_error() -> Column:
    text = F.col("text")
    has_invalid_number = F.exists(
        F.flatten("kept.lines"), lambda line: F.array_contains(line.amounts, math.nan)
    )
    return (
        F.when(text.isNull() | ~text.rlike(r"[^\n]"), "empty_body")
        .when(text.rlike(rf"\A\n{_DATA_ROW_PATTERN}"), "data_first")
        .when(F.size("sections") < SECTIONS_PER_EXPORT, "few_sections")
        .when(F.isnull("first_period_end"), "bad_period")
        .when(has_invalid_number, "bad_number")
        .when(F.isnull("currency"), "no_currency")
    )


def validate_exports(payloads: DataFrame, layout: Layout) -> DataFrame:
    """Add ``kept`` sections, ``first_period_end``, ``currency`` and ``reason`` to every row.

    ``reason`` is the first validation error, or null if the export is valid.
    """
    first_header = F.get(F.get("sections", 0).rows[0], 1)
    first_label = F.get("kept", 0).lines[0].label
    return (
        _with_sections(payloads)
        .withColumn("kept", _select_layout_sections(layout))
        .withColumn("first_period_end", parse_month_end(first_header))
        .withColumn(
            "currency",
            F.get(extract_matches(first_label, _LABEL_CURRENCY_PATTERN, 1), 0),
        )
        .withColumn("reason", _first_validation_error())
        .drop("text", "sections")
    )


def parse_exports(payloads: DataFrame, layout: Layout) -> DataFrame:
    """Validate and deduplicate exports. Only rejected ones keep ``body``, to limit shuffle size."""
    return (
        validate_exports(spread(payloads), layout)
        .withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
        .dropDuplicates(DOWNLOAD_KEY)
    )


def get_rejected_exports(exports: DataFrame) -> DataFrame:
    """Return the parsed exports that failed validation, with their reason and body."""
    return exports.filter("reason IS NOT NULL").select(*DOWNLOAD_KEY, "reason", "body")


def extract_ratio_facts(exports: DataFrame) -> DataFrame:
    """Flatten the valid parsed exports into the ``ratio_facts`` schema.

    Only the first period header is read; each subsequent column is one year later, so a trailing
    twelve-month column is treated as the next fiscal year. Short rows are padded with nulls. The
    first section holds monetary amounts, so the currency is appended to its name.
    """
    period_placeholders = F.array_repeat(F.lit(0), F.col("section.periods"))
    cells = (
        exports.filter("reason IS NULL")
        .select("*", F.posexplode("kept").alias("kept_no", "section"))
        .select("*", F.posexplode("section.lines").alias("row_no", "line"))
        .select("*", F.posexplode(period_placeholders).alias("period_no", "filler"))
    )
    currency_suffix = F.when(F.col("kept_no") == 0, F.col("currency"))
    return cells.select(
        *DOWNLOAD_KEY,
        "currency",
        "section.section_no",
        F.concat_ws(" ", "section.section_name", currency_suffix).alias("section_name"),
        "row_no",
        F.col("line.label").alias("row_label"),
        add_years_to_month_end("first_period_end", F.col("period_no")).alias(
            "period_end"
        ),
        F.get("line.amounts", "period_no").alias("amount"),
    )
