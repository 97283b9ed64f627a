"""The raw inputs of the outcomes build, bundled for the jobs that need several of them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from splitlens.sources import readers


@dataclass(frozen=True)
class RawSources:
    """Raw tables: web hits, identity links, experiment config, accounts and event facts."""

    web_hits: DataFrame
    id_links: DataFrame
    experiments: DataFrame
    finance_events: DataFrame
    accounts: DataFrame
    step_events: DataFrame | None = None
    usage_events: DataFrame | None = None
    subscriptions: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> RawSources:
        """Read every raw table of a table folder with its declared schema."""

        def read(name: str) -> DataFrame:
            return readers.read_table(spark, data_dir, name)

        return cls(
            web_hits=read("web_hits"),
            id_links=read("id_links"),
            experiments=read("experiments"),
            finance_events=read("finance_events"),
            accounts=read("accounts"),
            step_events=read("step_events"),
            usage_events=read("usage_events"),
            subscriptions=read("subscriptions"),
        )

    def replace(self, **tables: DataFrame) -> RawSources:
        """A copy with some tables swapped, for instance filtered to new rows."""
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        values.update(tables)
        return RawSources(**values)
