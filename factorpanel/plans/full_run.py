"""End-to-end pipeline from raw inputs to the saved screen.

Each stage saves its table with a tag that fingerprints its input files and settings. A stage is
skipped if its table's tag already matches, so an interrupted run resumes where it stopped and
new prices do not trigger reparsing of the reports. Report files are parsed incrementally.
"""

from pyspark.sql import DataFrame

from factorpanel.operators.panel import build_panel, reprice_panel
from factorpanel.operators.prices import label_prices
from factorpanel.operators.screen import screen_panel
from factorpanel.operators.universe import (
    build_file_listings,
    listed_pairs,
    build_page_listings,
    select_primary_symbols,
)
from factorpanel.plans.feeds import merge_prices
from factorpanel.plans.inputs import STORED_TABLES, Inputs
from factorpanel.runtime import cached, run_concurrently
from factorpanel.sinks.arrivals import FileBatch
from factorpanel.sinks.download_ledger import DownloadLedger
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.ratio_exports import (
    extract_ratio_facts,
    parse_exports,
    get_rejected_exports,
)
from factorpanel.sources.statement_pages import (
    extract_statement_facts,
    extract_statement_units,
    get_rejected_downloads,
)
from factorpanel.sources.tables import DOWNLOAD_KEY, fingerprint

FILES, PAGES = "listing_files", "listing_pages"
# Output tables that downstream jobs read.
SAVED_SCREEN_TABLES = ("universe", "panel", "screen")


class FullRun:
    """A pipeline run that reads ``inputs`` and writes to ``out``, loading three feeds concurrently.

    ``lists`` is the table :data:`FILES`, the table :data:`PAGES`, or a directory of listing files.
    """

    def __init__(
        self, inputs: Inputs, out: Workspace, as_of_year: int, lists: str = FILES
    ):
        self.inputs = inputs
        self.out = out
        self.as_of_year = as_of_year
        self.lists = lists

    def screen(self) -> DataFrame:
        """Refresh any stale stages and return the saved screen."""
        tag, panel = self._saved_panel()
        return self.out.table("screen").ensure(tag, lambda: screen_panel(panel))

    def saved_screen(self) -> DataFrame:
        """Load the saved screen regardless of its listing source, building it only if missing."""
        is_saved = all(self.out.table(name).exists() for name in SAVED_SCREEN_TABLES)
        return self.out.load("screen") if is_saved else self.screen()

    def repriced_screen(self, target: Workspace) -> tuple[DataFrame, DataFrame]:
        """Merge the price sheets and write a repriced screen to ``target``.

        Returns the original and the repriced screen.
        """
        spark = self.inputs.spark
        original_screen, (daily_prices, tag) = run_concurrently(
            spark, self.saved_screen, lambda: merge_prices(self.inputs, self.out)
        )
        tag += f" {fingerprint(spark, map(self.out.path, SAVED_SCREEN_TABLES))} as of {self.as_of_year}"
        universe = target.table("universe").ensure(
            tag, lambda: self.out.load("universe")
        )
        labels = target.table("price_labels").ensure(
            tag,
            lambda: label_prices(daily_prices, listed_pairs(universe), self.as_of_year),
        )
        saved_panel = self.out.load("panel")
        symbols = select_primary_symbols(universe)
        panel = target.table("panel").ensure(
            tag,
            lambda: reprice_panel(saved_panel, symbols, labels).select(
                saved_panel.columns
            ),
        )
        return original_screen, target.table("screen").ensure(
            tag, lambda: screen_panel(panel)
        )

    def screens_by_list(self) -> DataFrame:
        """Save and return a screen per listing, keyed by ``url`` and priced by its own symbols."""
        tag, panel = self._saved_panel()
        universe = self.out.load("universe")
        labels = self.out.load("price_labels")
        symbols = select_primary_symbols(
            universe.withColumnRenamed("file_name", "url"), "url"
        )
        panels = self.out.table("list_panels").ensure(
            tag, lambda: reprice_panel(panel, symbols, labels)
        )
        return self.out.table("list_screens").ensure(
            tag, lambda: screen_panel(panels, ["url"])
        )

    def _saved_panel(self) -> tuple[str, DataFrame]:
        loaders = [self._load_statements, self._load_ratios, self._label_prices]
        tag = " ".join(run_concurrently(self.inputs.spark, *loaders))
        return tag, self.out.table("panel").ensure(tag, self._panel)

    def _load_listings(self) -> str:
        def save_tables(tables: dict[str, DataFrame]) -> None:
            for name, df in tables.items():
                self.out.table(name).ensure(tag, lambda df=df: df)

        listing_dir = None if self.lists in (FILES, PAGES) else self.lists
        tag = fingerprint(
            self.inputs.spark, [listing_dir or self.inputs.path(self.lists)]
        )
        if self.lists == PAGES:
            with cached(self.inputs.page_lists()) as fetches:
                save_tables(build_page_listings(fetches))
        else:
            save_tables(build_file_listings(self.inputs.file_rows(listing_dir)))
        return tag

    def _label_prices(self) -> str:
        tag = f"{self._load_listings()} {self.inputs.fingerprint('prices')} as of {self.as_of_year}"
        prices = self.inputs.table("prices")
        pairs = listed_pairs(self.out.load("universe"))
        labels_table = self.out.table("price_labels")
        labels_table.ensure(tag, lambda: label_prices(prices, pairs, self.as_of_year))
        return tag

    def _store(
        self, batch: FileBatch, name: str, df: DataFrame, **changes: DataFrame
    ) -> None:
        batch.store(self.out.keyed(name, DOWNLOAD_KEY), df, **changes)

    def _load_ratios(self) -> str:
        def load_batch(batch: FileBatch) -> None:
            with cached(parse_exports(batch.rows, self.inputs.layout())) as exports:
                self._store(batch, "ratio_quarantine", get_rejected_exports(exports))
                self._store(batch, "ratio_facts", extract_ratio_facts(exports))

        layout_tag = self.inputs.fingerprint("ratio_layout")
        return self.inputs.consume(
            "ratio_payloads", self.out, load_batch, "full_run", layout_tag
        )

    def _load_statements(self) -> str:
        ledger = DownloadLedger(self.out)

        def load_batch(batch: FileBatch) -> None:
            with cached(ledger.downloads(batch.rows, afresh=batch.is_all)) as downloads:
                units = extract_statement_units(downloads)
                rejected = get_rejected_downloads(downloads)
                run_concurrently(
                    self.inputs.spark,
                    lambda: self._store(
                        batch, "statement_quarantine", rejected, delete=units
                    ),
                    lambda: self._store(batch, "statement_units", units),
                    lambda: self._store(
                        batch, "statement_facts", extract_statement_facts(downloads)
                    ),
                )
                batch.store(ledger.table, ledger.entries(downloads))

        return self.inputs.consume(
            "statement_payloads", self.out, load_batch, "full_run"
        )

    def _panel(self) -> DataFrame:
        tickers = self.out.load("universe").select("ticker").distinct()
        filtered_dfs = [
            self.out.load(name).join(tickers, "ticker", "left_semi")
            for name in STORED_TABLES
        ]
        return build_panel(*filtered_dfs, self.out.load("price_labels"))
