"""A stored table that takes small changes without rewriting its other rows.

Each change is a version: a folder of new rows, and a list of the earlier rows that these replace. Readers take all rows but
the replaced ones; the list is small, so Spark mostly broadcasts it. A version counts once its marker is written, so one that
stopped halfway is invisible and is written again by the next attempt.

`compact` writes the current rows as a single version into the other of two folders, replacing what was there before the
last compaction. So superseded rows go, while readers of the version before can finish.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions.joins import dimension_join

SLOTS = ("a", "b")
#: A table with this many versions is worth compacting.
MOST_VERSIONS = 20


@dataclass(frozen=True)
class ChangeLog:
    """The table under `path`, with rows told apart by the column `key`."""
    spark: SparkSession
    path: str
    key: str

    def _versions(self) -> list[tuple[str, int, str]]:
        """(slot, version, tag) of all complete versions, in order."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/done")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(((slot, int(number), tag) for slot, number, tag in (n.split("-", 2) for n in names if n.count("-") > 1)), key=lambda v: v[1])

    def _current(self) -> list[tuple[str, int, str]]:
        """The versions since the last compaction, which begins the slot that was written last."""
        versions = self._versions()
        return [v for v in versions if v[0] == versions[-1][0] and v[1] >= max([n for s, n, _ in versions if s != v[0]], default=-1)]

    def latest(self) -> int:
        """Number of the last complete version, -1 if there is none."""
        return max((n for _, n, _ in self._versions()), default=-1)

    def before(self, tag: str) -> int:
        """Number of the last version, not counting one written under `tag`: what an earlier attempt of a batch did is left out."""
        versions = self._versions()
        return self.latest() - (1 if versions and versions[-1][2] == tag else 0)

    def read(self, upto: int | None = None) -> DataFrame:
        """The current rows with `version`, the one that wrote them; or those right after version `upto`, unless compacted away."""
        versions = [v for v in self._current() if upto is None or v[1] <= upto]
        numbers = [n for _, n, _ in versions]
        rows, replaced = (self.spark.read.parquet(f"{self.path}/{part}/{versions[0][0]}").where(F.col(number).isin(numbers))
                          for part, number in (("rows", "version"), ("replaced", "by")))
        return rows.join(replaced.drop("by"), [self.key, "version"], "left_anti")

    def _finish(self, slot: str, number: int, tag: str) -> int:
        self.spark.createDataFrame([(number,)], "version int").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/done/{slot}-{number}-{tag}")
        return number

    def _nothing_replaced(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.key, F.lit(0).alias("version")).limit(0)

    def apply(self, rows: DataFrame, replaced: DataFrame | None = None, tag: str = "") -> int:
        """Add `rows`, which replace the stored rows named by (key, version) in `replaced`; returns the version's number.

        With a `tag`, the change takes the place of the last version if that has the same one: a batch that runs again.
        """
        slot = self._versions()[-1][0] if self._versions() else SLOTS[0]
        number = (self.before(tag) if tag else self.latest()) + 1
        replaced = self._nothing_replaced(rows) if replaced is None else replaced.select(self.key, "version")
        rows.write.mode("overwrite").parquet(f"{self.path}/rows/{slot}/version={number}")
        replaced.write.mode("overwrite").parquet(f"{self.path}/replaced/{slot}/by={number}")
        return self._finish(slot, number, tag)

    def merge_newest(self, updates: DataFrame, order: tuple[str, ...]) -> None:
        """Keep for each key the row greatest in `order` of the stored ones and `updates`. Only new or replaced rows are written."""
        best = Window.partitionBy(self.key).orderBy(*[F.col(c).desc() for c in order])
        new = updates.withColumn("_place", F.row_number().over(best)).where("_place = 1").drop("_place").persist(StorageLevel.MEMORY_AND_DISK)
        if self.latest() < 0:
            self.apply(new)
        else:
            new.count()
            stored = self.read().select(self.key, "version", F.struct(*order).alias("known"))
            known = dimension_join(stored, new.select(self.key), self.key, "left_semi")
            wins = new.join(known, self.key, "left").where(F.col("known").isNull() | (F.struct(*order) > F.col("known"))).persist(StorageLevel.MEMORY_AND_DISK)
            if not wins.isEmpty():
                self.apply(wins.drop("known", "version"), wins.where("version is not null"))
            wins.unpersist()
        new.unpersist()

    def compact(self) -> int:
        """Write all current rows anew as one version, without the replaced ones."""
        slot, last, _ = self._versions()[-1]
        other, rows = SLOTS[1 - SLOTS.index(slot)], self.read().drop("version")
        rows.withColumn("version", F.lit(last + 1)).write.mode("overwrite").partitionBy("version").parquet(f"{self.path}/rows/{other}")
        self._nothing_replaced(rows).withColumn("by", F.lit(last + 1)).write.mode("overwrite").parquet(f"{self.path}/replaced/{other}")
        return self._finish(other, last + 1, "")

    def compact_if_long(self, most: int = MOST_VERSIONS) -> None:
        if len(self._current()) >= most:
            self.compact()
