"""The current-row database every report and view is built on."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cobuy.operators.versions import current_rows
from cobuy.sources.exports import read_exports
from cobuy.sources.schemas import ENTITY_TABLES


@dataclass
class Database:
    """Raw change logs of the seven entity tables and their current rows.

    ``history[name]`` is the raw export; attributes such as ``members`` are
    the current rows (per key, the latest version). Everything is lazy:
    building a Database runs no Spark job.
    """

    history: dict[str, DataFrame]
    requests_log: DataFrame | None = None
    _current: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def from_exports(cls, spark: SparkSession, source_dir: str, with_requests: bool = False) -> "Database":
        names = list(ENTITY_TABLES) + (["requests"] if with_requests else [])
        frames = read_exports(spark, source_dir, names)
        return cls(
            history={n: frames[n] for n in ENTITY_TABLES},
            requests_log=frames.get("requests"),
        )

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Database":
        return cls(history={n: frames[n] for n in ENTITY_TABLES}, requests_log=frames.get("requests"))

    @classmethod
    def from_current(cls, frames: dict[str, DataFrame]) -> "Database":
        """A Database over tables that hold one row per key already."""
        return cls(history=dict(frames), _current=dict(frames))

    def current(self, name: str) -> DataFrame:
        if name not in self._current:
            self._current[name] = current_rows(self.history[name], ENTITY_TABLES[name].key)
        return self._current[name]

    @property
    def requests(self) -> DataFrame:
        if self.requests_log is None:
            raise ValueError("this Database was opened without the request log")
        return self.requests_log

    @cached_property
    def members(self) -> DataFrame:
        return self.current("members")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.current("suppliers")

    @cached_property
    def products(self) -> DataFrame:
        return self.current("products")

    @cached_property
    def groupbuys(self) -> DataFrame:
        return self.current("groupbuys")

    @cached_property
    def orders(self) -> DataFrame:
        return self.current("member_orders")

    @cached_property
    def payments(self) -> DataFrame:
        return self.current("payments")

    @cached_property
    def fulfillments(self) -> DataFrame:
        return self.current("fulfillments")
