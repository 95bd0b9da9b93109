"""A Spark data source over a remote series feed, one partition per series.

The fetch itself is a function passed in, ``fetcher(series_id, start, end)``
returning (date text, value text) pairs. Spark runs one task per series, so
series are fetched in parallel across executors, and a series whose fetch
fails becomes one row with its error instead of stopping the others. The
rows have the fetch-log layout (plus ``error``), so the usual normalisation
and incremental load apply to them unchanged.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# The reader runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED_SCHEMA = ("run_id bigint, series_id string, date string, value string, "
               "fetched_at timestamp_ntz, error string")

Fetcher = Callable[[str, str, str], Iterable[tuple[str, str]]]


class SeriesPartition(InputPartition):
    def __init__(self, series_id: str):
        super().__init__(series_id)
        self.series_id = series_id


class SeriesFeedReader(DataSourceReader):
    def __init__(self, options: dict, fetcher: Fetcher):
        self.series = [s for s in options.get("series", "").split(",") if s]
        self.start = options.get("start", "1800-01-01")
        self.end = options.get("end", dt.date.today().isoformat())
        self.run_id = int(options.get("run_id", "0"))
        self.fetched_at = dt.datetime.fromisoformat(options["fetched_at"])
        self.fetcher = fetcher

    def partitions(self) -> Sequence[InputPartition]:
        return [SeriesPartition(s) for s in self.series]

    def read(self, partition: SeriesPartition):
        sid = partition.series_id
        try:
            rows = list(self.fetcher(sid, self.start, self.end))
        except Exception as exc:  # a failing series is reported, not raised
            yield (self.run_id, sid, None, None, self.fetched_at, f"{type(exc).__name__}: {exc}")
            return
        for date, value in rows:
            yield (self.run_id, sid, date, value, self.fetched_at, None)


def feed_source(fetcher: Fetcher, name: str = "series_feed") -> type[DataSource]:
    """A data source class bound to ``fetcher``, to register with the session."""

    class SeriesFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return FEED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return SeriesFeedReader(self.options, fetcher)

    return SeriesFeed


def fetch_series(spark: SparkSession, fetcher: Fetcher, series: Sequence[str],
                 fetched_at: dt.datetime, run_id: int = 0, start: str = "1800-01-01",
                 end: str | None = None) -> DataFrame:
    """Fetch every listed series through ``fetcher``, one Spark task per series."""
    spark.dataSource.register(feed_source(fetcher))
    reader = (spark.read.format("series_feed").option("series", ",".join(series))
              .option("start", start).option("run_id", str(run_id))
              .option("fetched_at", fetched_at.isoformat()))
    if end is not None:
        reader = reader.option("end", end)
    return reader.load()
