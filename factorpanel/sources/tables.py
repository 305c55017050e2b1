"""Input table schemas and readers. Each table is a Parquet file or directory ``NAME.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A download is the data fetched for one company at one timestamp.
DOWNLOAD_KEY = ["ticker", "fetched_at"]
# An annual panel has one row per company and fiscal year.
PANEL_KEY = ["ticker", "fiscal_year"]

# SQL expressions for the path and modification time of a row's source file.
FILE_PATH = "_metadata.file_path"
FILE_MODIFIED = "unix_millis(_metadata.file_modification_time)"

SCHEMAS = {
    "listing_files": "file_name string, file_bytes binary",
    "listing_pages": "url string, fetched_at timestamp_ntz, html string",
    "ratio_payloads": "ticker string, fetched_at timestamp_ntz, body string",
    "ratio_layout": "section_no int, heading string, section_name string",
    "statement_payloads": """
        ticker string, fetched_at timestamp_ntz, report_type string, body string""",
    "prices": "symbol string, trade_date date, adj_close double, fetched_at timestamp_ntz",
    "price_sheets": """
        sheet_id bigint, fetched_at timestamp_ntz, symbols array<string>,
        quotes array<struct<trade_date: date, closes: array<double>>>""",
    "ratio_facts": """
        ticker string, fetched_at timestamp_ntz, currency string, section_no int,
        section_name string, row_no int, row_label string, period_end date, amount double""",
    "statement_facts": """
        ticker string, fetched_at timestamp_ntz, report_type string, item_no int, parent_no int,
        title string, period_end date, amount double""",
    "statement_units": """
        ticker string, fetched_at timestamp_ntz, fiscal_year_end int, currency string""",
    "saved_panel": """
        ticker string, fiscal_year int, currency string, shares_basic double, cash double,
        ebitda double, revenue double, opex double, assets double, bvps double, st_debt double,
        lt_debt double, eps double, current_liabilities double, roa double, ocf double,
        net_income double, current_ratio double, shares_mil double, gross_margin double,
        asset_turnover double, roic double, eoy_price double, winner_12m int""",
}
# Statement line items with each company's as-reported labels.
SCHEMAS["filed_facts"] = SCHEMAS["statement_facts"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Read an input table as a file stream; ``files_per_batch=0`` means no batch size limit."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a directory, whereas a glob can match a directory or a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def list_table_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """List ``path, length, modified`` for all files at or under ``paths`` without reading them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .selectExpr(f"{FILE_PATH} AS path", "length", f"{FILE_MODIFIED} AS modified")
        .coalesce(spark.sparkContext.defaultParallelism)
    )


def compute_files_digest(files: DataFrame) -> str:
    """Compute an order-independent hash of the rows from :func:`list_table_files`."""
    return files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0] or "empty"


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash that changes when a file at or under ``paths`` is added, removed or changed."""
    return compute_files_digest(list_table_files(spark, paths))
