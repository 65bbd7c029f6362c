"""Messages stored by topic and date, of which whole dates can expire."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.files import names_in, opened

DAY = dt.timedelta(days=1)


class DatedStore:
    """A new folder of messages, ``topic=<t>/day=<d>``, written and expired in one run.

    ``expire`` deletes the folders of dates that have expired as a whole; the
    cut inside the first date that is left is exact and is applied on reading.
    A cut never moves back, so an earlier one brings nothing back.  Only
    folders that this object wrote are deleted.
    """

    def __init__(self, spark: SparkSession, messages: DataFrame, name: str, time_col: str = "kafka_ts"):
        self.spark, self.time_col = spark, time_col
        self.path = work_dir(spark, name)
        self.cuts: dict[str, dt.datetime] = {}
        # A topic's busy day is split over several tasks.
        dated = messages.withColumns({"day": F.to_date(time_col), "stored_topic": F.col("topic")})
        dated.hint("rebalance", "topic", "day").write.partitionBy("stored_topic", "day").parquet(self.path)
        self.schema = dated.schema

    def expire(self, as_of: dt.datetime, keep_for: Mapping[str, dt.timedelta]) -> list[str]:
        """Drop what is older than its topic's ``keep_for`` at ``as_of``; topics without one keep everything.

        Returns the deleted folders.
        """
        deleted = []
        for topic, kept in keep_for.items():
            cut = self.cuts[topic] = max(as_of - kept, self.cuts.get(topic, as_of - kept))
            folder = os.path.join(self.path, f"stored_topic={topic}")
            for name in names_in(self.spark, folder):
                if name.startswith("day=2") or name.startswith("day=1"):
                    begins = dt.datetime.combine(dt.date.fromisoformat(name[4:]), dt.time(), dt.timezone.utc)
                    if begins + DAY <= cut:
                        fs, expired = opened(self.spark, os.path.join(folder, name))
                        fs.delete(expired, True)
                        deleted.append(f"{topic}/{name[4:]}")
        return deleted

    def messages(self) -> DataFrame:
        """The messages that are left."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        for topic, cut in self.cuts.items():
            day = F.lit((cut.astimezone(dt.timezone.utc)).date())
            rows = rows.where((F.col("stored_topic") != topic) | ((F.col("day") >= day) & (F.col(self.time_col) >= F.lit(cut))))
        return rows.drop("stored_topic", "day")
