"""Input loading and preprocessing shared across jobs."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorpanel.operators import metrics
from factorpanel.operators.prices import label_prices
from factorpanel.operators.screen import screen_panel, with_next_year_outcomes
from factorpanel.operators.universe import (
    build_universe,
    listed_pairs,
    select_primary_symbols,
)
from factorpanel.sinks.arrivals import FileBatch, consume
from factorpanel.sinks.folder import Folder
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.listings import file_rows, page_lists, read_listing_folder
from factorpanel.sources.ratio_exports import Layout, parse_exports, read_layout
from factorpanel.sources.statement_pages import assemble_downloads, parse_responses
from factorpanel.sources.tables import (
    PANEL_KEY,
    SCHEMAS,
    fingerprint,
    read_table,
    table_path,
)

STORED_TABLES = ("ratio_facts", "statement_facts", "statement_units")
# Maps input table names to the names jobs save them under, where the two differ.
SAVED_TABLE_NAMES = {"saved_panel": "panel", "prices": "day_prices"}


class Inputs:
    """Reader for the input tables in ``data_dir``, either raw or preprocessed.

    A table can be landed source data or another job's output. ``data_dir`` may be a
    comma-separated list of directories; each table is read from the first one that contains it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folders = str(data_dir).split(",")

    def without(self, excluded_dir: str) -> "Inputs":
        """Return a copy with ``excluded_dir`` removed from the search path."""
        return Inputs(
            self.spark, ",".join(path for path in self.folders if path != excluded_dir)
        )

    def _find(self, name: str) -> tuple[str, str | None]:
        """Return the directory containing a table, and its saved name if it is a job output."""
        for folder in self.folders:
            if Folder(self.spark, folder).has(table_path(".", name)):
                return folder, None
            if (
                Workspace(self.spark, folder)
                .table(saved_name := SAVED_TABLE_NAMES.get(name, name))
                .exists()
            ):
                return folder, saved_name
        raise FileNotFoundError(
            f"there is no table {name} in {', '.join(self.folders)}"
        )

    def path(self, name: str) -> str:
        """Return the path to an input table's files."""
        folder, saved_name = self._find(name)
        return f"{folder}/{saved_name}" if saved_name else table_path(folder, name)

    def table(self, name: str) -> DataFrame:
        """Read an input table with the columns declared in its schema."""
        folder, saved_name = self._find(name)
        if not saved_name:
            return read_table(self.spark, folder, name)
        columns = StructType.fromDDL(SCHEMAS[name]).names
        return Workspace(self.spark, folder).load(saved_name).select(columns)

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint of the named tables' current files."""
        return "-".join([*names, fingerprint(self.spark, map(self.path, names))])

    def consume(
        self,
        name: str,
        workspace: Workspace,
        process_batch: Callable[[FileBatch], object],
        consumer: str,
        settings: str = "",
    ) -> str:
        """Run :func:`consume` on the table's files that ``consumer`` has not yet processed."""
        if self._find(name)[1]:
            # A saved table's files are only valid as a set, so any change forces a full reload.
            settings += self.fingerprint(name)
        step, path = f"{consumer}_{name}", self.path(name)
        return consume(
            workspace, step, path, lambda: self.table(name), process_batch, settings
        )

    def file_rows(self, listing_dir: str | None = None) -> DataFrame:
        """Parse listing rows from ``listing_dir`` if given, otherwise from ``listing_files``."""
        if listing_dir:
            return file_rows(read_listing_folder(self.spark, listing_dir))
        return file_rows(self.table("listing_files"))

    def page_lists(self) -> DataFrame:
        """Parse the listing from each fetched page."""
        return page_lists(self.table("listing_pages"))

    def universe(self) -> DataFrame:
        """Build the universe from the listing files."""
        return build_universe(self.file_rows(), "file_name")

    def listed_pairs(self) -> DataFrame:
        """Return the distinct ``ticker, symbol`` pairs in the listing files."""
        return listed_pairs(self.universe())

    def layout(self) -> Layout:
        """Read the layout that defines which sections to extract from a ratio export."""
        return read_layout(self.table("ratio_layout"))

    def ratio_exports(self) -> DataFrame:
        """Parse and validate all landed ratio exports."""
        return parse_exports(self.table("ratio_payloads"), self.layout())

    def statement_responses(self) -> DataFrame:
        """Parse and validate all landed statement responses."""
        return parse_responses(self.table("statement_payloads"))

    def statement_downloads(self) -> DataFrame:
        """Group the landed statement responses by download."""
        return assemble_downloads(self.statement_responses())

    def ratio_lines(self, metric_keys: Iterable[str] | None = None) -> DataFrame:
        """Return each company's latest stored ratio lines, keyed by metric."""
        return metrics.ratio_lines(self.table("ratio_facts"), metric_keys)

    def statement_lines(
        self,
        metric_keys: Iterable[str] | None = None,
        title_map: DataFrame | None = None,
    ) -> DataFrame:
        """Return each company's latest stored statement lines, keyed by metric.

        If ``title_map`` is given, titles are first mapped to their canonical form.
        """
        facts = self.table("statement_facts")
        facts = (
            facts
            if title_map is None
            else metrics.apply_canonical_titles(facts, title_map)
        )
        return metrics.statement_lines(
            facts, self.table("statement_units"), metric_keys
        )

    def price_labels(self, as_of_year: int) -> DataFrame:
        """Compute year-end prices and winner flags for each listed company's primary symbol."""
        return label_prices(
            self.table("prices"), select_primary_symbols(self.universe()), as_of_year
        )

    def panel_sources(self, as_of_year: int) -> list[DataFrame]:
        """Return the stored facts and units and the price labels needed to build a panel."""
        return [*map(self.table, STORED_TABLES), self.price_labels(as_of_year)]

    def panel(self) -> DataFrame:
        """Read and deduplicate the saved panel."""
        # Duplicates are exact copies. Including the only string column in the keys lets Spark use
        # a hash aggregate instead of a sort, and still prune the columns a job does not need.
        return self.table("saved_panel").dropDuplicates([*PANEL_KEY, "currency"])

    def screen(self) -> DataFrame:
        """Deduplicate the saved panel and add all derived columns."""
        # Deduplicate with one set per company so the screen's window can reuse the same shuffle.
        panel = self.table("saved_panel")
        distinct_rows = F.array_distinct(
            F.collect_set(F.struct(*panel.drop("ticker").columns))
        )
        companies = panel.groupBy("ticker").agg(distinct_rows.alias("years"))
        return screen_panel(companies.select("ticker", F.inline("years")))

    def screen_with_outcomes(self) -> DataFrame:
        """Return the screen with each row's next-year outcome and forward return."""
        return with_next_year_outcomes(self.screen())
