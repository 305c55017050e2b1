"""Parse exchange listings from tab-separated files or fetched web pages.

Both sources produce one row per line, with a ``row_no`` and an array of ``fields``. Each listing
ends with a sentinel row whose ``fields`` is null. Row numbers come from array positions, so no
window function is needed, regardless of listing size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.functions import markup, pages
from factorpanel.functions.arrays import drop_first, without_last
from factorpanel.functions.text import extract_matches, decode_utf8
from factorpanel.runtime import limit_batch_size, spread

FETCH_KEY = ["url", "fetched_at"]
LINES_PER_CHUNK = 10_000

_NON_EMPTY_LINE_PATTERN = r"[^\t\n][^\n]*"
_FIELD_PATTERN = r"[^\t]+"


def _list_indexed_file_names(scan: DataFrame) -> DataFrame:
    """Return every ``file_name`` in the scan's file index without moving names out of the JVM."""
    spark = scan.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    # Escape plus signs: they are literal in a path, but url_decode would turn them into spaces.
    encoded_name = F.replace(
        F.substring_index("value", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return uris.select(F.url_decode(encoded_name).alias("file_name"))


def read_listing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's ``*.txt`` files into the ``listing_files`` schema."""
    scan = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder)
    )
    files = scan.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content AS file_bytes"
    )
    # Empty files are valid listings but the scan skips them, so recover them from its file index.
    empty_files = _list_indexed_file_names(scan).join(files, "file_name", "left_anti")
    return files.unionByName(empty_files.withColumn("file_bytes", F.lit(b"")))


def file_rows(files: DataFrame) -> DataFrame:
    """Parse each ``.txt`` file into ``file_name, row_no, fields`` rows, plus a sentinel row.

    Invalid bytes, empty fields and lines without fields are dropped. There is no trimming, quote
    handling or header row. To handle skewed file sizes, files are split into chunks and
    repartitioned before their lines are split into fields.
    """
    lines = F.array_append(
        extract_matches(decode_utf8(F.col("file_bytes")), _NON_EMPTY_LINE_PATTERN), None
    )
    chunk_starts = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(LINES_PER_CHUNK))
    split_lines = F.transform(
        "lines", lambda line: extract_matches(line, _FIELD_PATTERN)
    )
    return (
        files.filter(F.col("file_name").endswith(".txt"))
        .select("file_name", lines.alias("lines"))
        .withColumn("start", F.explode(chunk_starts))
        .withColumn("lines", F.slice("lines", F.col("start") + 1, LINES_PER_CHUNK))
        .repartition("file_name", "start")
        .select(
            "file_name", "start", F.posexplode(split_lines).alias("offset", "fields")
        )
        .select(
            "file_name", (F.col("start") + F.col("offset")).alias("row_no"), "fields"
        )
    )


def page_lists(fetched_pages: DataFrame) -> DataFrame:
    """Return ``url, fetched_at, lines`` per fetch; ``lines`` is null if there is no company table.

    The header row and each row's last cell (a link) are dropped. A field is null if its cell is
    empty or has more than one child node.
    """
    limit_batch_size(fetched_pages.sparkSession)
    table_cells = pages.extract(markup.listing_table, "html", "array<array<string>>")
    return (
        spread(fetched_pages)
        .select(*FETCH_KEY, table_cells.alias("cells"))
        .select(
            *FETCH_KEY, F.transform(drop_first("cells"), without_last).alias("lines")
        )
        .dropDuplicates(FETCH_KEY)
    )


def extract_page_rows(listings: DataFrame) -> DataFrame:
    """Explode each listing into ``url, fetched_at, row_no, fields`` rows, plus a sentinel row."""
    lines = F.array_append("lines", None)
    return listings.select(*FETCH_KEY, F.posexplode(lines).alias("row_no", "fields"))


def explode_row_fields(rows: DataFrame) -> DataFrame:
    """Explode listing rows into one row per field, with a zero-based ``field_no``."""
    return rows.select(
        "*", F.posexplode("fields").alias("field_no", "field_text")
    ).drop("fields")
