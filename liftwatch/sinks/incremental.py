"""Tables that batch and streaming jobs update incrementally, one delivery at a time.

Applying a delivery is idempotent, so an interrupted job can resume by replaying the last one. A delivery that is split
into several batches needs a distinct ``label`` for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from liftwatch import files
from liftwatch.functions import named
from liftwatch.operators.events import CTR, app_events, events
from liftwatch.periods import ALL_TIME, Period
from liftwatch.sinks.merged import MergedTable, RollupTable
from liftwatch.sinks.partitions import read_stored, upsert_summaries

_DELIVERED = "first_delivery int, last_delivery int, last_received timestamp"


class DailyKpiTable(RollupTable):
    """Daily feed KPIs in ``<folder>/daily_kpis``, partitioned by date, and the underlying per-user daily aggregates.

    A delivery overwrites only the date partitions that it affects.
    """

    schema = f"date date, user_id bigint, views bigint, likes bigint, {_DELIVERED}"
    combine = {
        "views": "sum",
        "likes": "sum",
        "first_delivery": "min",
        "last_delivery": "max",
        "last_received": "max",
    }
    group = ("date",)
    per_user = {"dau": "1L"}

    def __init__(self, spark: SparkSession, folder: str, tidy: bool = True) -> None:
        super().__init__(spark, files.join_path(folder, "daily_users"), tidy=tidy)
        self.published = files.join_path(folder, "daily_kpis")

    def apply(self, feed: DataFrame, delivery: int, label: str | None = None) -> None:
        count_exprs = {
            name: f"bigint(action <=> '{action}')"
            for name, action in (("views", "view"), ("likes", "like"))
        }
        delivery_exprs = dict.fromkeys(
            ["first_delivery", "last_delivery"], f"{delivery:d}"
        )
        self.merge(
            events(feed).select(
                "*",
                *named(**count_exprs, **delivery_exprs, last_received="received_at"),
            ),
            label or delivery,
        )

    def read(self) -> DataFrame:
        """Read the published daily KPIs."""
        metrics_ddl = "views bigint, likes bigint, ctr double, dau bigint"
        return read_stored(
            self.spark, self.published, f"date date, {metrics_ddl}, {_DELIVERED}"
        )

    def _publish(self, totals_df: DataFrame) -> None:
        upsert_summaries(
            totals_df.selectExpr("date", f"{CTR} AS ctr", "dau", *self.combine),
            self.published,
            "date",
        )


class FirstEntries(MergedTable):
    """Each user's first and last active date per service, based on events before the end of ``history``.

    Late-arriving rows can move a first date earlier. Future-dated events are stored with their event time in ``due``
    and take effect once a later run's history covers them. The end of ``history`` may therefore only move forward.
    """

    schema = "user_id bigint, service string, due timestamp, first_entry date, last_active date, first_delivery int"
    combine = {"first_entry": "min", "last_active": "max", "first_delivery": "min"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: Period = ALL_TIME,
        tidy: bool = True,
    ) -> None:
        super().__init__(spark, path, tidy=tidy)
        self.history = history

    def apply(
        self,
        feed: DataFrame,
        messages: DataFrame,
        delivery: int,
        label: str | None = None,
    ) -> None:
        columns = named(
            due="time",
            first_entry="date",
            last_active="date",
            first_delivery=f"{delivery:d}",
        )
        self.merge(app_events(feed, messages).select("*", *columns), label or delivery)

    def read(self) -> DataFrame:
        return (
            self._combined(self._rows(self._current()))
            .filter("due IS NULL")
            .drop("due")
        )

    def _combined(self, rows: DataFrame) -> DataFrame:
        """Aggregate by user and service. For future-dated events, only the earliest per date and delivery is needed."""
        is_future = f"due IS NOT NULL AND NOT {self.history.holds('due')}"
        future_key = expr(f"IF({is_future}, struct(first_entry, first_delivery), NULL)")
        agg_exprs = {
            name: f"{agg_func}({name})" for name, agg_func in self.combine.items()
        }
        users_df = rows.groupBy("user_id", "service", future_key).agg(
            *named(due=f"min(IF({is_future}, due, NULL))", **agg_exprs)
        )
        return users_df.select(*rows.columns)
