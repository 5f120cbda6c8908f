"""A versioned store for the five business tables, with atomic publication.

Layout under ``root``::

    parts/<table>/<token>/        Parquet files of one written part of a table
    manifest/                     one small JSON file per published version
    migration_log/, error_log/    append-only logs
    quarantine/                   append-only rejected records

A table is the union of the parts its latest manifest lists. Orders, lines and invoices are
insert-only, so a migration writes only its new rows as one more part; the supplier table, which is
updated in place by the source's rules, is rewritten as a single new part. Readers resolve the latest
manifest, and a manifest is written only after every part it lists is complete, so no reader sees a
partly written run and no location that is being read is ever overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from procurelake.schemas import BUSINESS_TABLES

# Manifest rows whose table_name starts with this carry a note (progress, counters), not a part.
NOTE_PREFIX = "#"

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("location", StringType()),
        StructField("note", StringType()),
        StructField("version", LongType()),
    ]
)


def observe(df: DataFrame, metrics: dict[str, Column] | None) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach aggregate ``metrics`` to a frame so the next action computes them as it runs.

    Returns the observed frame and a function giving the metrics once that action has run.
    """
    if not metrics:
        return df, dict
    obs = Observation(f"metrics-{uuid.uuid4().hex}")
    return df.observe(obs, *[c.alias(k) for k, c in metrics.items()]), lambda: dict(obs.get)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast a frame to a declared schema, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Snapshot:
    """One published state: the parts of every table, plus free-form notes such as progress."""

    version: int
    parts: dict[str, list[str]]
    notes: dict[str, str] = field(default_factory=dict)


class WarehouseStore:
    """Business tables kept as manifest-listed Parquet parts under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas or {name: spec[0] for name, spec in BUSINESS_TABLES.items()}
        self._cached: Snapshot | None = None

    # -- reading ---------------------------------------------------------------------------
    def latest(self, refresh: bool = False) -> Snapshot | None:
        """The latest published snapshot, or None before the first publication.

        The store assumes it is the only writer of its root, so the snapshot it published last
        is kept and reused; ``refresh`` reads the manifest again.
        """
        if self._cached is not None and not refresh:
            return self._cached
        try:
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/manifest")
            rows = manifest.where(
                F.col("version") == manifest.agg(F.max("version")).first()[0]
            ).collect()
        except AnalysisException:
            return None
        if not rows:
            return None
        parts: dict[str, list[str]] = {}
        notes: dict[str, str] = {}
        for r in rows:
            name = r["table_name"]
            if name.startswith(NOTE_PREFIX):
                notes[name[len(NOTE_PREFIX):]] = r["note"]
            elif r["location"] is not None:
                parts.setdefault(name, []).append(r["location"])
            else:
                parts.setdefault(name, [])
        self._cached = Snapshot(rows[0]["version"], parts, notes)
        return self._cached

    def notes(self) -> DataFrame:
        """(version, key, note) of every note that any published version carries."""
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/manifest")
        key = F.substring("table_name", len(NOTE_PREFIX) + 1, 1 << 30)
        return manifest.where(F.col("table_name").startswith(NOTE_PREFIX)).select("version", key.alias("key"), "note")

    def read_parts(self, table: str, locations: list[str]) -> DataFrame:
        schema = self.schemas[table]
        if not locations:
            return self.spark.createDataFrame([], schema)
        return conform(self.spark.read.schema(schema).parquet(*locations), schema)

    def tables(self, snapshot: Snapshot | None = None) -> dict[str, DataFrame]:
        snap = snapshot or self.latest()
        if snap is None:
            raise ValueError(f"nothing has been published under {self.root}")
        return {t: self.read_parts(t, snap.parts.get(t, [])) for t in self.schemas}

    # -- writing ---------------------------------------------------------------------------
    def new_token(self) -> str:
        return uuid.uuid4().hex

    def write_part(self, table: str, df: DataFrame, token: str) -> str:
        """Write one part of a table to a fresh location and return that location."""
        return self.write_part_observed(table, df, token)[0]

    def write_part_observed(
        self, table: str, df: DataFrame, token: str, metrics: dict[str, Column] | None = None
    ) -> tuple[str, dict]:
        """Write one part and compute ``metrics`` (aggregates over ``df``) in the same pass over the rows."""
        location = f"{self.root}/parts/{table}/{token}"
        observed, measured = observe(df, metrics)
        conform(observed, self.schemas[table]).write.mode("errorifexists").parquet(location)
        return location, measured()

    def publish(self, parts: dict[str, list[str]], notes: dict[str, str] | None = None) -> int:
        """Make a new state visible in one step: a new manifest file listing every part.

        The file appears whole when its write commits. A write stopped before that leaves nothing that
        readers or later publications see.
        """
        current = self.latest(refresh=True) if self._cached is None else self._cached
        version = 1 if current is None else current.version + 1
        rows = []
        for table, locations in parts.items():
            if locations:
                rows += [(table, loc, None, version) for loc in locations]
            else:
                rows.append((table, None, None, version))
        for key, note in (notes or {}).items():
            rows.append((NOTE_PREFIX + key, None, note, version))
        (
            self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(f"{self.root}/manifest")
        )
        self._cached = Snapshot(
            version, {t: list(v) for t, v in parts.items()}, dict(notes or {})
        )
        return version

    def bootstrap(self, tables: dict[str, DataFrame]) -> Snapshot:
        """Publish a first state from given tables, each written to a new part."""
        token = self.new_token()
        self.publish({name: [self.write_part(name, tables[name], token)] for name in self.schemas})
        return self.latest()
