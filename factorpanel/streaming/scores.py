"""Score a stream of annual panel rows, whose fiscal years may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.analytics.scores import get_latest_scores
from factorpanel.functions.aggregates import collect_sorted_structs
from factorpanel.functions.numbers import zero_filled
from factorpanel.operators.screen import SIGNAL_INPUTS
from factorpanel.sinks.workspace import Workspace
from factorpanel.streaming.live import StreamingTable, start_foreach_batch

_SCORES_SCHEMA = (
    "ticker string, fiscal_year int, p_score int, previous_score int, alert string"
)


def stream_latest_scores(
    panel: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingTable:
    """Maintain ``latest_scores``, rescoring only the companies in each micro-batch.

    The state holds the eight signal inputs per company and year, so late-arriving years are
    ordered correctly. Rows are deduplicated before the shuffle.
    """
    inputs = [zero_filled(name).alias(name) for name in SIGNAL_INPUTS]
    histories = panel.groupBy("ticker").agg(
        collect_sorted_structs("fiscal_year", *inputs).alias("years")
    )
    scores = workspace.keyed("latest_scores", ["ticker"])

    def update_scores(batch_df: DataFrame) -> None:
        scores.upsert(get_latest_scores(batch_df.select("ticker", F.inline("years"))))

    query = start_foreach_batch(
        histories, update_scores, workspace, "latest_scores", interval
    )
    return StreamingTable(query, lambda: scores.read(or_empty=_SCORES_SCHEMA))
