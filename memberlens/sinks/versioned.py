"""Tables whose content is replaced atomically by committing new versions.

A table lives in one folder.  Each write goes to a fresh ``v-<id>`` subfolder;
only after that write finished and passed its checks is a commit record added
under ``_commits``.  Readers take the version named by the greatest commit
record, so they see either the old or the new content, never a mix, and a job
that dies half-way leaves the previous content in place.  Every commit record
also carries a note (a batch id, a source position) so incremental jobs can
tell which input was already applied and skip it when rerun.

Old versions are left in place for readers that started before a switch;
removing them is a maintenance task outside these jobs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """A folder of committed versions; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self._staged: dict[str, str] = {}

    # Commit records are tiny JSON files handled through the Hadoop file
    # system the cluster uses, so committing and looking up versions costs no
    # Spark job.

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _commit_names(self) -> list[str]:
        fs, folder = self._fs_path(f"{self.path}/_commits")
        if not fs.exists(folder):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(folder)
                      if st.getPath().getName().endswith(".json"))

    def newest_records(self) -> Iterator[dict]:
        """Commit records from the newest back, each opened only when asked for."""
        jvm = self.spark.sparkContext._jvm
        for name in reversed(self._commit_names()):
            fs, path = self._fs_path(f"{self.path}/_commits/{name}")
            stream = fs.open(path)
            try:
                record = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
            yield record

    def commit_records(self) -> list[dict]:
        """Every commit record, oldest first."""
        return list(self.newest_records())[::-1]

    def latest_commit(self) -> dict | None:
        return next(self.newest_records(), None)

    def current(self) -> DataFrame | None:
        """The committed content, or None when nothing was committed yet."""
        last = self.latest_commit()
        if last is None:
            return None
        return self.read_version(last["version"], last["schema"])

    def new_version(self) -> str:
        """The name of a version folder that the caller fills itself, with several
        datasets that are to be switched by one commit."""
        return f"v-{uuid.uuid4().hex}"

    def stage(self, df: DataFrame, partition_by: list[str] | None = None,
              cluster_by: str | None = None) -> str:
        """Write ``df`` to a new, uncommitted version folder and return its name.

        ``cluster_by`` range-partitions the rows on that column first, so each
        task writes a contiguous slice (few partition folders per task, and a
        busy partition value is still split over several tasks).
        """
        version = self.new_version()
        if cluster_by:
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(n, cluster_by)
        writer = df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.path}/{version}")
        self._staged[version] = df.schema.json()
        return version

    def stage_each(self, df: DataFrame, column: str) -> list[tuple[int, str]]:
        """Write ``df`` once, as one uncommitted version per value of the integer ``column``,
        which the versions leave out.  Returns ``(value, version)`` in order of the values."""
        version = self.new_version()
        folder = f"{self.path}/{version}"
        rows = df.repartitionByRange(column, *[c for c in df.columns if c != column])
        rows.write.format(self.fmt).partitionBy(column).save(folder)
        fs, path = self._fs_path(folder)
        names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
        values = sorted(int(name.removeprefix(f"{column}=")) for name in names if name.startswith(f"{column}="))
        staged = [(value, f"{version}/{column}={value}") for value in values]
        schema = df.drop(column).schema.json()
        self._staged.update({part: schema for _, part in staged})
        return staged

    def read_version(self, version: str, schema_json: str | None = None) -> DataFrame:
        """One version's content; the schema recorded at commit time is used, so
        a version without rows still reads with its columns."""
        schema_json = schema_json or self._staged.get(version)
        reader = self.spark.read.format(self.fmt)
        if schema_json:
            reader = reader.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.load(f"{self.path}/{version}")

    def committed_versions(self) -> list[tuple[str, str | None]]:
        """``(version, schema)`` of every commit, oldest first."""
        return [(r["version"], r["schema"]) for r in self.commit_records()]

    def read_all(self) -> DataFrame | None:
        """The union of every committed version (for append-only tables).  Versions that
        were written together are read in one scan, however many there are."""
        together: dict[str, tuple[str | None, list[str]]] = {}
        for version, schema in self.committed_versions():
            folder = version.rpartition("/")[0] or version
            together.setdefault(folder, (schema, []))[1].append(f"{self.path}/{version}")
        out = None
        for schema, paths in together.values():
            reader = self.spark.read.format(self.fmt)
            if schema:
                reader = reader.schema(StructType.fromJson(json.loads(schema)))
            rows = reader.load(paths)
            out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
        return out

    def commit(self, version: str, note: str = "") -> None:
        """Make a staged version the current content: the record is written to a
        hidden file and renamed into place, so readers never see half a record.

        Commits are numbered, so their order doesn't depend on clocks; of two writers
        that want the same number, one fails.
        """
        self.commit_each([(version, note)])

    def commit_each(self, versions: Iterable[tuple[str, str]]) -> None:
        """Commit staged versions, given with their notes, one after the other.  A run that
        stops on the way leaves the first of them committed."""
        names = self._commit_names()
        number = int(names[-1][:15]) if names else 0
        for number, (version, note) in enumerate(versions, number + 1):
            key = f"{number:015d}"
            record = json.dumps({"key": key, "version": version, "note": note,
                                 "schema": self._staged.get(version)})
            fs, tmp = self._fs_path(f"{self.path}/_commits/.{uuid.uuid4().hex}.tmp")
            _, final = self._fs_path(f"{self.path}/_commits/{key}.json")
            out = fs.create(tmp, False)
            try:
                out.write(bytearray(record.encode("utf-8")))
            finally:
                out.close()
            if fs.exists(final) or not fs.rename(tmp, final):
                raise OSError(f"could not commit {version} to {self.path}")

    def replace(self, df: DataFrame, note: str = "", partition_by: list[str] | None = None,
                cluster_by: str | None = None) -> str:
        """Stage and commit in one step; returns the new version."""
        version = self.stage(df, partition_by, cluster_by)
        self.commit(version, note)
        return version
