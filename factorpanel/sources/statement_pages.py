"""Parse statement responses: JSON that wraps an HTML page of line items and annual figures.

Pages are parsed before any shuffle, in a single Arrow pass. Only the much smaller parsed outlines
are shuffled, once, to deduplicate them and group the three reports of each download.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.functions import markup, pages
from factorpanel.functions.numbers import parse_number
from factorpanel.functions.periods import parse_month_end, add_years_to_month_end
from factorpanel.functions.text import stripped
from factorpanel.runtime import limit_batch_size, spread
from factorpanel.sources.tables import DOWNLOAD_KEY

# The reports in a download, in fetch and validation order.
REPORTS = {"is": "income_statement", "bs": "balance_sheet", "cf": "cash_flow"}
# The final report in a download. Its fiscal year end and currency apply to all three.
LAST_REPORT = "cf"

RESPONSE_KEY = [*DOWNLOAD_KEY, "report_type"]
HEADER_COLUMNS = ["first_period_end", "period_count", "fiscal_year_end", "currency"]
UNIT_COLUMNS = ["fiscal_year_end", "currency"]

_OUTLINE_SCHEMA = """struct<
    first_period: string, period_count: int, fiscal_year_end: string, currency: string,
    items: array<struct<parent_no: int, label_id: string, title: string, data_no: int>>,
    data_rows: array<struct<label_id: string, cells: array<string>>>>"""


def _parse_row(row: Column) -> Column:
    def parse_amount(cell: Column) -> Column:
        return F.coalesce(parse_number(cell), parse_number(stripped(cell)))

    amounts = F.transform(row.cells, parse_amount)
    return F.struct(row.label_id.alias("label_id"), amounts.alias("amounts"))


def _first_validation_error() -> Column:
    def has_invalid_cells(row: Column) -> Column:
        return (F.size(row.cells) > F.col("period_count")) | F.exists(
            row.cells, F.isnull
        )

    return (
        F.when(F.isnull("page"), "bad_json")
        .when(F.greatest(*map(F.isnull, HEADER_COLUMNS)), "bad_header")
        .when(F.exists("items.title", F.isnull), "bad_label")
        .when(
            F.size(F.array_compact("items.data_no")) < F.size("page.data_rows"),
            "orphan_data",
        )
        .when(F.exists("page.data_rows", has_invalid_cells), "bad_cells")
    )


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Parse each response into header columns, ``items``, ``data_rows`` and ``fault``.

    ``fault`` is the first validation error. Only invalid responses keep their body.
    """
    limit_batch_size(payloads.sparkSession)
    supported = spread(payloads.filter(F.col("report_type").isin(*REPORTS)))
    outlines = supported.withColumn(
        "page", pages.extract(markup.statement_outline, "body", _OUTLINE_SCHEMA)
    )
    page = F.col("page")
    responses = outlines.withColumns(
        {
            "first_period_end": parse_month_end(page.first_period),
            "period_count": page.period_count,
            "fiscal_year_end": page.fiscal_year_end.try_cast("int"),
            "currency": page.currency,
            "items": page.items,
            "data_rows": F.transform(page.data_rows, _parse_row),
        }
    )
    return (
        responses.withColumn("fault", _first_validation_error())
        .withColumn("body", F.when(F.isnotnull("fault"), F.col("body")))
        .drop("page")
    )


def extract_response_headers(responses: DataFrame) -> DataFrame:
    """Return the periods and units of each response; unparseable values are null."""
    return responses.select(*RESPONSE_KEY, *HEADER_COLUMNS).distinct()


def extract_response_items(responses: DataFrame) -> DataFrame:
    """Return each response's visible line items as a tree in which a root is its own parent."""
    return (
        responses.dropDuplicates(RESPONSE_KEY)
        .select(*RESPONSE_KEY, F.posexplode("items").alias("item_no", "item"))
        .select(
            *RESPONSE_KEY, "item_no", "item.parent_no", "item.label_id", "item.title"
        )
    )


def extract_response_cells(responses: DataFrame) -> DataFrame:
    """Return the cells of each response's visible data rows, even those with no matching label."""
    cells = F.posexplode("row.amounts").alias("period_no", "amount")
    return (
        responses.dropDuplicates(RESPONSE_KEY)
        .select(*RESPONSE_KEY, F.posexplode("data_rows").alias("data_no", "row"))
        .select(*RESPONSE_KEY, "data_no", "row.label_id", cells)
    )


def _get_report_failure(report_type: str) -> Column:
    """Return a struct describing why a report cannot be loaded, or null if it is valid."""
    report = F.col(REPORTS[report_type])
    reason = F.when(report.isNull(), "missing_report").otherwise(report.fault)
    details = F.struct(
        F.lit(report_type).alias("report_type"),
        reason.alias("reason"),
        report.body.alias("body"),
    )
    return F.when(reason.isNotNull(), details)


def assemble_downloads(responses: DataFrame) -> DataFrame:
    """Group responses into one row per download, with a struct per report and ``failure``.

    ``failure`` describes the first missing or invalid report, and is null if the download
    is valid.
    """
    report = F.struct(
        "report_type", *HEADER_COLUMNS, "items", "data_rows", "fault", "body"
    )
    report_aggs = [
        F.first(F.when(F.col("report_type") == code, report), ignorenulls=True).alias(
            name
        )
        for code, name in REPORTS.items()
    ]
    return (
        responses.groupBy(*DOWNLOAD_KEY)
        .agg(*report_aggs)
        .withColumn("failure", F.coalesce(*map(_get_report_failure, REPORTS)))
    )


def get_rejected_downloads(downloads: DataFrame) -> DataFrame:
    """Return downloads that failed validation, with the failing report's type, reason and body."""
    return downloads.filter("failure IS NOT NULL").select(*DOWNLOAD_KEY, "failure.*")


def get_unrecoverable_downloads(downloads: DataFrame) -> DataFrame:
    """Like :func:`get_rejected_downloads`, but ignore missing reports, which may arrive late."""
    failures = [
        F.when(F.isnotnull(name), _get_report_failure(code))
        for code, name in REPORTS.items()
    ]
    return get_rejected_downloads(
        downloads.withColumn("failure", F.coalesce(*failures))
    )


def _get_accepted_downloads(downloads: DataFrame) -> DataFrame:
    units = {unit: F.col(REPORTS[LAST_REPORT])[unit] for unit in UNIT_COLUMNS}
    return downloads.filter("failure IS NULL").withColumns(units)


def extract_statement_units(downloads: DataFrame) -> DataFrame:
    """Return the accepted downloads in the ``statement_units`` schema."""
    return _get_accepted_downloads(downloads).select(*DOWNLOAD_KEY, *UNIT_COLUMNS)


def extract_statement_facts(downloads: DataFrame) -> DataFrame:
    """Flatten the accepted downloads into the ``statement_facts`` schema, plus unit columns.

    Each item gets one row per period of its report; missing or non-numeric amounts are null.
    """
    cells = (
        _get_accepted_downloads(downloads)
        .select(
            *DOWNLOAD_KEY,
            *UNIT_COLUMNS,
            F.explode(F.array(*REPORTS.values())).alias("report"),
        )
        .select("*", F.posexplode("report.items").alias("item_no", "item"))
        .selectExpr("*", "explode(sequence(0, report.period_count - 1)) AS period_no")
    )
    return cells.select(
        *DOWNLOAD_KEY,
        "report.report_type",
        "item_no",
        "item.parent_no",
        "item.title",
        add_years_to_month_end("report.first_period_end", F.col("period_no")).alias(
            "period_end"
        ),
        F.get(F.get("report.data_rows", "item.data_no").amounts, "period_no").alias(
            "amount"
        ),
        *UNIT_COLUMNS,
    )
