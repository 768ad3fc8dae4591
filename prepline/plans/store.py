"""Restart-safe table publishing without deletes.

Every write goes to a fresh attempt folder; only after the write succeeded is a
commit marker created whose file name records the unit and the attempt.
Readers see committed attempts only, so a job stopped half-way leaves nothing
visible, and a rerun neither duplicates nor needs to remove anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from prepline.session import list_names, write_marker


class CommitLog:
    """Committed units under ``root``: ``root/data/<unit>/<attempt>`` plus markers
    ``root/_commits/<unit>@<sequence>@<attempt>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self) -> list[tuple[str, int, str]]:
        out = []
        for name in list_names(self.spark, f"{self.root}/_commits"):
            parts = name.split("@")
            if len(parts) == 3 and parts[1].isdigit():
                out.append((parts[0], int(parts[1]), parts[2]))
        return out

    def units(self) -> dict[str, str]:
        """unit -> path of its latest committed attempt."""
        latest: dict[str, tuple[int, str]] = {}
        for unit, seq, attempt in self._markers():
            if unit not in latest or seq > latest[unit][0]:
                latest[unit] = (seq, attempt)
        return {u: f"{self.root}/data/{u}/{a}" for u, (_, a) in latest.items()}

    def write(self, unit: str, df: DataFrame, fmt: str = "parquet", by: tuple[str, ...] = (), **options) -> str:
        attempt = f"attempt-{uuid.uuid4().hex}"
        path = f"{self.root}/data/{unit}/{attempt}"
        writer = df.write.format(fmt).partitionBy(*by)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save(path)
        write_marker(self.spark, f"{self.root}/_commits/{unit}@{time.time_ns()}@{attempt}")
        return path

    def read(self, unit: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
        path = self.units().get(unit)
        if path is None:
            return None
        reader = self.spark.read.format(fmt)
        if schema:
            reader = reader.schema(schema)
        return reader.load(path)

    def read_all(self, prefix: str, schema: str) -> DataFrame:
        """Union of the latest attempts of every unit starting with ``prefix``."""
        paths = [p for u, p in sorted(self.units().items()) if u.startswith(prefix)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


