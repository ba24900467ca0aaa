"""Resolve the topic lists configured for jobs into partition assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero
from logflow.model import SCOPE_COLS
from logflow.plans.components import find_connected_components
from logflow.plans.joins import join_aggregate

# Settings required to start a job, mapped to the problem reported when each is missing.
REQUIRED_SETTINGS = {
    "brokers": "no_brokers",
    "store_address": "no_store",
    "group_id": "no_group",
}


def filter_jobs_with_group(jobs: DataFrame) -> DataFrame:
    """Keep the jobs that have a consumer group. Only these can have committed offsets."""
    return jobs.filter(F.col("group_id") != "")


def get_job_scopes(jobs: DataFrame) -> DataFrame:
    """Return the ID and scope of each job that has a consumer group."""
    return filter_jobs_with_group(jobs).select("job_id", *SCOPE_COLS)


def explode_subscriptions(jobs: DataFrame) -> DataFrame:
    """Return one row per job and subscribed ``topic``. Names are neither trimmed nor case-folded."""
    topics = F.array_remove(F.array_distinct(F.split("topic_list", ",")), "")
    return jobs.withColumn("topic", F.explode(topics)).drop("topic_list")


def get_partition_assignments(jobs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return one row per job and live partition of its topics, with the partition's bounds."""
    return explode_subscriptions(jobs).join(bounds, "topic")


def find_startup_problems(jobs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return one row per job and problem that would prevent it from starting.

    Trailing commas are ignored, but an empty item elsewhere is looked up like any other topic.
    """
    topic_list = F.expr("trim(TRAILING ',' FROM coalesce(topic_list, ''))")
    setting_checks = [
        F.when(F.coalesce(setting, F.lit("")) == "", problem)
        for setting, problem in REQUIRED_SETTINGS.items()
    ]
    problems = F.array_compact(
        F.array(*setting_checks, F.when(topic_list == "", "no_topics"))
    )
    missing_settings = jobs.select(
        "job_id", F.explode(problems).alias("problem"), F.lit("").alias("detail")
    )
    job_topics = jobs.filter(topic_list != "").select(
        "job_id", F.explode(F.array_distinct(F.split(topic_list, ","))).alias("topic")
    )
    unknown_topics = join_aggregate(
        job_topics, bounds.select("topic").distinct(), ["topic"], "left_anti"
    ).select(
        "job_id",
        F.lit("unknown_topic").alias("problem"),
        F.col("topic").alias("detail"),
    )
    return missing_settings.unionByName(unknown_topics)


def group_connected_topics(jobs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Group live topics into units: connected components of topics linked by shared scopes.

    Each topic in a scope is linked to the scope's minimum topic name, which connects them all
    without generating every pair. A unit is identified by its minimum topic name.
    """
    topics = bounds.groupBy("topic").agg(F.count("*").alias("partitions"))
    subscriptions = explode_subscriptions(filter_jobs_with_group(jobs)).select(
        *SCOPE_COLS, "topic"
    )
    live_subscriptions = join_aggregate(subscriptions, topics, ["topic"], "left_semi")
    anchors = live_subscriptions.groupBy(*SCOPE_COLS).agg(
        F.min("topic").alias("anchor")
    )
    components = find_connected_components(
        join_aggregate(live_subscriptions, anchors, SCOPE_COLS).select(
            "topic", "anchor"
        )
    )
    scope_counts = anchors.groupBy(F.col("anchor").alias("topic")).agg(
        F.count("*").alias("scopes")
    )
    members = (
        topics.join(components.withColumnRenamed("node", "topic"), "topic", "left")
        .join(scope_counts, "topic", "left")
        .select(
            "topic", F.coalesce("least", "topic").alias("unit"), "partitions", "scopes"
        )
    )
    unit_stats = members.groupBy("unit").agg(
        F.count("*").alias("unit_topics"),
        F.sum("partitions").alias("unit_partitions"),
        or_zero(F.sum("scopes")).alias("unit_scopes"),
    )
    return join_aggregate(members, unit_stats, ["unit"]).select(
        "topic", *unit_stats.columns
    )
