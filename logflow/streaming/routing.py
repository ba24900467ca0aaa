"""Fan out a multi-topic stream into one directory per topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.plans.joins import join_lookup
from logflow.plans.workspace import cached
from logflow.sources.record_table import RecordTable
from logflow.streaming.views import View


class TopicRouter(View):
    """A view that routes each known topic to its own directory and quarantines all other records.

    ``known_topics`` is called for each batch, so a new topic is routed without a restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, known_topics: Callable[[], DataFrame]
    ):
        super().__init__(path)
        self._known_topics = known_topics
        self._folders = RecordTable(spark, f"{path}/topics", ["topic"])
        self._quarantine = RecordTable(spark, f"{path}/quarantine")

    def apply(self, batch: DataFrame) -> None:
        topic_lookup = self._known_topics().select("topic", F.lit(True).alias("known"))
        is_known = F.col("known").isNotNull()
        with cached(
            join_lookup(batch.distinct(), topic_lookup, ["topic"], "left")
        ) as records:
            self._folders.merge(records.filter(is_known).drop("known"))
            self._quarantine.merge(records.filter(~is_known).drop("known"))

    def read(self) -> DataFrame:
        routed = self._folders.read().withColumn("destination", F.lit("folder"))
        quarantined = self._quarantine.read().withColumn(
            "destination", F.lit("quarantine")
        )
        return routed.unionByName(quarantined)
