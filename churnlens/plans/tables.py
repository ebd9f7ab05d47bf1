"""Shared loading of the five raw exports and their typed and cleaned forms.

Tables are built on first use, so a report that needs one table never plans the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import integrate as I
from churnlens.operators.typing import clean_table, typed_table
from churnlens.schemas import TABLES
from churnlens.sources.raw import read_raw


class LazyTables(Mapping):
    """A read-only ``{table name: DataFrame}`` whose entries are built when first read."""

    def __init__(self, build: Callable[[str], DataFrame]):
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def raw(spark: SparkSession, source_dir: str) -> Mapping[str, DataFrame]:
    base = source_dir.rstrip("/")
    return LazyTables(lambda t: read_raw(spark, f"{base}/{t}.parquet", t))


def typed(spark: SparkSession, source_dir: str) -> Mapping[str, DataFrame]:
    r = raw(spark, source_dir)
    return LazyTables(lambda t: typed_table(r[t], t))


def clean(spark: SparkSession, source_dir: str) -> Mapping[str, DataFrame]:
    r = raw(spark, source_dir)
    return LazyTables(lambda t: clean_table(r[t], t))


def account_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.account_table(clean(spark, source_dir))


def subscription_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.subscription_table(clean(spark, source_dir))
