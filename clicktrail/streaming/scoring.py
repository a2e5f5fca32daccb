"""Streaming model inference for scoring requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from clicktrail.contract import NO_CATEGORY, SHOP_CONTRACT, Contract
from clicktrail.operators.counting import count_by
from clicktrail.operators.requests import get_rejected_requests, filter_valid_requests
from clicktrail.plans.scoring import load_scoring_model
from clicktrail.sources.storage import Location
from clicktrail.sources.tables import SCHEMAS
from clicktrail.streaming.base import StreamJob, cached

_count_outcomes = partial(
    count_by, columns=["request_date", "predicted_class"], measure="requests"
)


class RequestScoring(StreamJob):
    """Scores or rejects each request_id exactly once, however late retries arrive, and counts outcomes per day.

    The saved model is verified when the job is constructed, before any stream starts.
    """

    def __init__(
        self,
        output: Location,
        model_folder: Location,
        contract: Contract = SHOP_CONTRACT,
    ):
        super().__init__(output, contract)
        self.model = load_scoring_model(model_folder)
        self.outcomes = self.change_log(
            "outcomes",
            "request_date date, predicted_class bigint, requests bigint",
            _count_outcomes,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["request_id"])

    def write_batch(self, batch: DataFrame, folder: Location, batch_id: int) -> None:
        with cached(batch):
            scored_df = self.model.predict(filter_valid_requests(batch, self.contract))
            predictions_df = (folder / "predictions").write_table(
                scored_df.selectExpr(
                    "request_id", "requested_at", "predicted_class", "probabilities"
                )
            )
            rejected_df = (folder / "rejects").write_table(
                get_rejected_requests(batch, self.contract)
            )
        request_date_sql = "CAST(requested_at AS DATE) AS request_date"
        outcomes_df = predictions_df.selectExpr(
            request_date_sql, "predicted_class"
        ).union(rejected_df.selectExpr(request_date_sql, f"{NO_CATEGORY}L"))
        self.outcomes.append(_count_outcomes(outcomes_df), folder, batch_id)

    def predictions(self) -> DataFrame:
        schema = "request_id bigint, requested_at timestamp_ntz, predicted_class bigint, probabilities array<double>"
        return self.batches.read_all("predictions", schema).drop("version")

    def rejects(self) -> DataFrame:
        issues_schema = (
            "issues array<struct<column_name string, rule string, observed bigint>>"
        )
        return self.batches.read_all(
            "rejects", f"{SCHEMAS['scoring_requests']}, {issues_schema}"
        ).drop("version")

    def daily_counts(self) -> DataFrame:
        """Return request counts by date and predicted class. Rejected requests are counted as class 0."""
        return self.outcomes.read()
