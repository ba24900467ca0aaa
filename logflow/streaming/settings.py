"""Consumer job settings, passed with ``spark-submit --conf``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.offsets import RESET_POLICIES
from logflow.model import DEFAULT_NAMESPACE, DEFAULT_ROOT_PATH, PARTITION_COLS, Scope
from logflow.operators.commits import validate_seek_requests
from logflow.sources.archive_files import ROOT_FOLDERS
from logflow.sources.kafka import KafkaLog
from logflow.sources.logs import LogSource, ParquetLog
from logflow.sources.offset_store import DEFAULT_SHARDS, OffsetStore, is_offset_store
from logflow.sources.parts import GRACE_PERIOD
from logflow.sources.sinks import write_report
from logflow.sources.tables import SCHEMAS
from logflow.streaming.batches import BATCH_INTERVAL
from logflow.streaming.consumer import (
    REPORT_RETENTION,
    Consumer,
    BatchHandler,
    resolve_resume_offsets,
)
from logflow.streaming.handlers import make_text_writer
from logflow.streaming.report import RunReport

CONF_PREFIX = "spark.app."
_KAFKA_PREFIX = "kafka."

SAVED, GIVEN = "saved", "given"
START_POSITIONS = (SAVED, *RESET_POLICIES, GIVEN)


def parse_topics(topic_list: str) -> tuple[str, ...]:
    """Split on commas, dropping duplicates and trailing empty items. Whitespace is not trimmed."""
    topics_csv = topic_list.rstrip(",")
    if not topics_csv:
        raise ValueError("the topic list is empty")
    return tuple(dict.fromkeys(topics_csv.split(",")))


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a consumer's source, offset commit scope and output location."""

    topics: tuple[str, ...]
    scope: Scope
    store: str
    output: str
    brokers: str | None = None
    log: str | None = None
    bounds: str | None = None
    history: str | None = None
    interval: timedelta = BATCH_INTERVAL
    batch_limit: int | None = None
    ordered: bool = False
    in_order: bool = False
    late_records: bool = False
    late_offsets: int | None = None
    arrivals: tuple[str, ...] = ROOT_FOLDERS
    store_shards: int | None = None
    grace: timedelta = GRACE_PERIOD
    keep_reports: timedelta = REPORT_RETENTION
    start_at: str = SAVED
    seek_requests: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if bool(self.brokers) == bool(self.log):
            raise ValueError(
                f"set exactly one of {CONF_PREFIX}brokers and {CONF_PREFIX}log"
            )
        if self.start_at.lower() not in START_POSITIONS:
            raise ValueError(
                f"{CONF_PREFIX}startAt must be one of {', '.join(START_POSITIONS)}"
            )
        if self.start_at.lower() == GIVEN and not self.seek_requests:
            raise ValueError(
                f"a start at given offsets needs {CONF_PREFIX}seekRequests"
            )

    @classmethod
    def from_conf(cls, conf: Mapping[str, str]) -> "JobSettings":
        """Parse the ``spark.app.*`` settings. Empty values are treated as unset."""
        app_conf = {
            k.removeprefix(CONF_PREFIX): v
            for k, v in conf.items()
            if k.startswith(CONF_PREFIX) and v
        }
        if missing := [
            key
            for key in ("topic", "groupId", "offsetStore", "output")
            if key not in app_conf
        ]:
            raise ValueError(
                f"missing settings: {', '.join(CONF_PREFIX + name for name in missing)}"
            )
        return cls(
            topics=parse_topics(app_conf["topic"]),
            scope=Scope(
                app_conf["groupId"],
                app_conf.get("namespace", DEFAULT_NAMESPACE),
                app_conf.get("rootPath", DEFAULT_ROOT_PATH),
            ),
            store=app_conf["offsetStore"],
            output=app_conf["output"],
            brokers=app_conf.get("brokers"),
            log=app_conf.get("log"),
            bounds=app_conf.get("bounds"),
            history=app_conf.get("offsetHistory"),
            interval=_parse_duration(app_conf.get("batchSeconds"), BATCH_INTERVAL),
            batch_limit=(
                int(app_conf["batchLimit"]) if "batchLimit" in app_conf else None
            ),
            ordered=app_conf.get("ordered", "false").lower() == "true",
            in_order=app_conf.get("inOrder", "false").lower() == "true",
            late_records=app_conf.get("lateRecords", "false").lower() == "true",
            late_offsets=(
                int(app_conf["lateOffsets"]) if "lateOffsets" in app_conf else None
            ),
            arrivals=tuple(
                folder.strip("/") for folder in app_conf.get("arrivals", "").split(",")
            ),
            store_shards=(
                int(app_conf["storeShards"]) if "storeShards" in app_conf else None
            ),
            grace=_parse_duration(app_conf.get("graceSeconds"), GRACE_PERIOD),
            keep_reports=_parse_duration(
                app_conf.get("reportSeconds"), REPORT_RETENTION
            ),
            start_at=app_conf.get("startAt", SAVED),
            seek_requests=app_conf.get("seekRequests"),
            kafka_options={
                name.removeprefix(_KAFKA_PREFIX): value
                for name, value in app_conf.items()
                if name.startswith(_KAFKA_PREFIX)
            },
        )

    @property
    def lines_dir(self) -> str:
        """The default output directory for records written as text."""
        return f"{self.output}/lines"

    def source(self, spark: SparkSession) -> LogSource:
        """Create the configured Kafka or Parquet log source."""
        if self.brokers:
            return KafkaLog(spark, self.brokers, self.batch_limit, self.kafka_options)
        return ParquetLog(spark, self.log, self.bounds, self.ordered, self.arrivals)

    def open_store(self, spark: SparkSession) -> OffsetStore:
        """Open the offset store. New stores are sharded by scope; existing ones keep their layout."""
        num_shards = self.store_shards or (
            None if is_offset_store(spark, self.store) else DEFAULT_SHARDS
        )
        return OffsetStore(spark, self.store, self.history, num_shards, self.grace)

    def consumer(
        self,
        spark: SparkSession,
        handler: BatchHandler | None = None,
        report: RunReport | None = None,
    ) -> Consumer:
        """Create a consumer that by default resumes from saved offsets and writes text lines."""
        source = self.source(spark)
        store = self.open_store(spark)
        consumer = Consumer(
            source,
            store,
            self.scope,
            self._starts(
                resolve_resume_offsets(source, store, self.scope, self.topics)
            ),
            handler or make_text_writer(self.lines_dir),
            f"{self.output}/runs",
            batch_limit=self.batch_limit,
            in_order=self.in_order,
            late_records=self.late_records,
            late_offsets=self.late_offsets,
            announce=report.batch if report else None,
        )
        if report:
            report.start_up(consumer.starts, store.saved(self.scope, self.topics))
        return consumer

    def _starts(self, resume_offsets: DataFrame) -> DataFrame:
        """Resolve the start offsets according to ``start_at``.

        With explicit offsets, only the partitions of accepted seek requests are assigned. The other
        requests are written to ``rejected``.
        """
        position = self.start_at.lower()
        if position == SAVED:
            return resume_offsets
        if position in RESET_POLICIES:
            return resume_offsets.withColumn(
                "start_offset", F.col(RESET_POLICIES[position])
            )
        reader = resume_offsets.sparkSession.read.schema(SCHEMAS["seek_requests"])
        validated = validate_seek_requests(
            self.scope.select(reader.parquet(self.seek_requests)), resume_offsets
        )
        is_accepted = F.col("outcome") == "applied"
        write_report(validated.filter(~is_accepted), f"{self.output}/rejected")
        seek_offsets = validated.filter(is_accepted).select(
            *PARTITION_COLS, F.col("target_offset").alias("start_offset")
        )
        return resume_offsets.drop("start_offset").join(
            seek_offsets.distinct(), PARTITION_COLS
        )


def _parse_duration(seconds: str | None, default: timedelta) -> timedelta:
    return default if seconds is None else timedelta(seconds=float(seconds))
