"""Streaming inference for hypothetical species scenarios."""

from pyspark.sql.streaming import StreamingQuery

from taxonrisk.models.classifiers import ThreatModel
from taxonrisk.plans.serving import score_scenarios
from taxonrisk.sources.tables import table_path
from taxonrisk.streaming.feeds import Feed

SCENARIO_SCORES_TABLE = "scenario_scores"


def start_scenario_scoring(
    scenarios: Feed, model_folder: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each scenario's score to the ``scenario_scores`` table in ``folder``, exactly once.

    The saved model is loaded once at startup, so every micro-batch in a run uses the same model.
    """
    scores = score_scenarios(scenarios.rows, ThreatModel.load(model_folder))
    writer = scores.writeStream.format("parquet").option(
        "path", table_path(folder, SCENARIO_SCORES_TABLE)
    )
    return scenarios.start(writer, folder, interval)
