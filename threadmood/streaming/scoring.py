"""Score micro-batches of comments against a static submissions table."""

from pyspark.sql import DataFrame

from threadmood.learning.model import SentimentModel
from threadmood.operators.comments import strip_id_prefix
from threadmood.operators.scoring import score_comments, tally_comments
from threadmood.streaming.live import build_static_lookup


class MicroBatchScorer:
    """Scores a micro-batch exactly as the batch jobs do, reading only the referenced submissions.

    A micro-batch is a static DataFrame, so it can be scored with a model of any size.
    """

    def __init__(self, submissions: DataFrame, model: SentimentModel):
        self.model = model
        self._look_up = build_static_lookup(
            submissions.select("id", "title", "score"), "id"
        )

    def submissions_of(self, comments: DataFrame) -> DataFrame:
        return self._look_up(comments.select(strip_id_prefix("link_id").alias("id")))

    def score(self, comments: DataFrame) -> DataFrame:
        return score_comments(comments, self.submissions_of(comments), self.model)

    def tally(self, comments: DataFrame, *group_columns: str) -> DataFrame:
        return tally_comments(
            comments, self.submissions_of(comments), self.model, *group_columns
        )
