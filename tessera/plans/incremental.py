"""Incremental daily market run: append the newest export lines to stored
history and extend the indicators, ending equal to a full recompute.

Both the table-wide forward fill and the per-index windows look only
backwards, so a new batch of lines needs just two small pieces of state from
the stored history:

* ``carry``: the last non-null value of every column (one row), which fills
  the gaps the new lines cannot fill themselves;
* ``tails``: the last 30 cleaned lines of every index, enough for the longest
  frame (30-line volatility of 1-line returns).

Every batch writes its lines as they came, its cleaned lines, its indicator rows
and the new state under ``batch=K/attempt=U`` and then a commit record naming
that attempt.
Readers use committed attempts only, so a crashed run leaves nothing visible
and the next run simply redoes the batch in a fresh attempt folder.

Lines whose ``seq`` is already stored are ignored, so repeating a batch is a
no-op. A line that arrives late (a ``seq`` below the newest one, but not stored)
changes what lies after it, but not far: a gap takes its value only up to the next
line that has one, and a window up to 30 lines of the same index later. Those lines
are computed again and stored as newer versions in a batch of their own. Late lines
that arrive together are worked in together, as one stretch from the first to the last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.fill import fill_gaps
from tessera.plans import market

TAIL_LINES = 30
_WINDOW_COLUMNS = [market.ORDER, *market.KEYS, "close_px"]


@dataclass
class Commit:
    batch: int
    attempt: str
    max_seq: int
    #: This batch holds late lines and newer versions of stored ones.
    late: bool = False


def _with_carry(filled: DataFrame, carry: Row | None) -> DataFrame:
    """Fill the gaps before a column's first value from the line before the first one."""
    if carry is None:
        return filled
    return filled.select(*[
        F.coalesce(F.col(c), F.lit(carry[c]).cast(filled.schema[c].dataType)).alias(c)
        if c != "seq" and carry[c] is not None else F.col(c)
        for c in filled.columns
    ])


def _nearest_lines(lines: DataFrame, latest: bool) -> DataFrame:
    """The latest (or earliest) lines of every index, as many as the longest frame needs."""
    w = Window.partitionBy("index_name").orderBy(F.col("seq").desc() if latest else F.col("seq"))
    return lines.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= TAIL_LINES).drop("_rn")


def _last_line(lines: DataFrame) -> DataFrame:
    return lines.agg(F.max_by(F.struct(*lines.columns), "seq").alias("_last")).select("_last.*")


def _widen(bounds: list[int], enough: Callable[[int], bool]) -> int:
    """The first of the 1st, 2nd, 4th, ... bound that reaches far enough, else the last one."""
    n = 1
    while n < len(bounds) and not enough(bounds[n - 1]):
        n *= 2
    return bounds[min(n, len(bounds)) - 1]


class MarketHistory:
    """Stored history, indicators and state of the incremental market job."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")

    # -- committed state ----------------------------------------------------------
    def commits(self) -> list[Commit]:
        """The batches that make up the current history, oldest first."""
        try:
            rows = self.spark.read.schema("attempt string, max_seq long, late boolean, batch int").json(f"{self.root}/_commits").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise
        return sorted((Commit(r["batch"], r["attempt"], r["max_seq"], bool(r["late"])) for r in rows), key=lambda c: c.batch)

    def _path(self, table: str, commit: Commit) -> str:
        return f"{self.root}/{table}/batch={commit.batch}/attempt={commit.attempt}"

    def _stored(self, table: str, commits: list[Commit]) -> DataFrame:
        rows = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*[self._path(table, c) for c in commits])
        return rows.withColumnRenamed("batch", "_batch").drop("attempt")

    def read(self, table: str, commits: list[Commit] | None = None) -> DataFrame | None:
        """The current version of every line of a table."""
        commits = self.commits() if commits is None else commits
        if not commits:
            return None
        rows = self._stored(table, commits)
        late = [c for c in commits if c.late]
        if late:
            newest = self._stored(table, late).groupBy("seq").agg(F.max("_batch").alias("_newest"))
            rows = rows.join(newest, "seq", "left").where(F.col("_newest").isNull() | (F.col("_batch") >= F.col("_newest")))
            rows = rows.drop("_newest")
        return rows.drop("_batch")

    def indicators(self) -> DataFrame | None:
        """All committed indicator rows (one per export line)."""
        return self.read("indicators")

    def _commit(self, commit: Commit, tables: dict[str, DataFrame]) -> Commit:
        for table, df in tables.items():
            df.write.parquet(self._path(table, commit))
        # The batch number comes back from the folder name when commits are read. A
        # run stopped before its record was complete may have left the folder behind.
        self.spark.createDataFrame(
            [(commit.attempt, commit.max_seq, commit.late)], "attempt string, max_seq long, late boolean"
        ).coalesce(1).write.mode("append").json(f"{self.root}/_commits/batch={commit.batch}")
        return commit

    # -- one batch ------------------------------------------------------------------
    def append(self, lines: DataFrame) -> Commit | None:
        """Process new export lines; returns the last new commit, or None if nothing was new."""
        commits = self.commits()
        if not commits:
            return self._append_new(lines, None)
        last = commits[-1]
        late = self._late(lines, commits)
        patched = self._work_in(late, commits) if late is not None else None
        new = lines.where(F.col("seq") > F.lit(last.max_seq))
        return self._append_new(new, patched or last) or patched

    def _append_new(self, new: DataFrame, last: Commit | None) -> Commit | None:
        """Add lines that follow all stored ones."""
        if not new.limit(1).collect():
            return None
        carry = self.spark.read.parquet(self._path("carry", last)).collect()[0] if last else None
        filled = _with_carry(fill_gaps(new, "seq"), carry).checkpoint(eager=True)
        context = filled.select(*_WINDOW_COLUMNS)
        if last is not None:
            context = self.spark.read.parquet(self._path("tails", last)).unionByName(context)
        min_new, max_new = filled.agg(F.min("seq"), F.max("seq")).collect()[0]
        return self._commit(Commit(last.batch + 1 if last else 0, uuid.uuid4().hex[:12], int(max_new)), {
            "lines": new,
            "history": filled,
            "indicators": market.indicators(context).where(F.col("seq") >= F.lit(min_new)),
            "tails": _nearest_lines(context, latest=True),
            "carry": _last_line(filled),
        })

    # -- late lines -------------------------------------------------------------------
    def _late(self, lines: DataFrame, commits: list[Commit]) -> DataFrame | None:
        """Lines at or below the newest stored ``seq`` that were never stored, if any."""
        older = lines.where(F.col("seq") <= F.lit(commits[-1].max_seq))
        if not older.limit(1).collect():
            return None
        late = older.join(self._stored("lines", commits).select("seq"), "seq", "left_anti").select(*lines.columns)
        late = late.checkpoint(eager=True)
        return late if late.limit(1).collect() else None

    def _work_in(self, late: DataFrame, commits: list[Commit]) -> Commit:
        """Store late lines and compute again what they change."""
        last, seq = commits[-1], F.col("seq")
        raw, history = self._stored("lines", commits).drop("_batch"), self.read("history", commits)
        values = [c for c in late.columns if c != "seq"]
        seen = late.agg(F.min("seq").alias("seq"), F.max("seq").alias("_max"), *[F.count(c).alias(c) for c in values]).collect()[0]
        first, latest = seen["seq"], seen["_max"]
        # Ends of stored batches, from the stretch outwards: files beyond them need no reading.
        ends = sorted({c.max_seq for c in commits})
        below = [e for e in reversed(ends) if e < first] + [None]
        above = [e for e in ends if e > latest]

        # A late value fills gaps up to the next line that has one of its own.
        given = [c for c in values if seen[c]]

        def next_values(end: int) -> list[int | None]:
            span = raw.where((seq > latest) & (seq <= end))
            return list(span.agg(F.max("seq"), *[F.min(F.when(F.col(c).isNotNull(), seq)) for c in given]).collect()[0])[1:]

        found = next_values(_widen(above, lambda end: None not in next_values(end)))
        stop = last.max_seq + 1 if None in found else max(found, default=latest + 1)
        inside = (seq >= first) & (seq < stop)
        before = history.where(seq < first)
        if below[0] is not None:
            before = before.where(seq >= below[0])
        carry = _last_line(before).collect()[0]
        filled = fill_gaps(raw.where(inside).unionByName(late), "seq")
        filled = _with_carry(filled, carry).checkpoint(eager=True)

        # Indices with a line in the stretch, before or after; theirs are the windows that change.
        narrow = history.select(*_WINDOW_COLUMNS)
        touched = (
            filled.select("index_name").unionByName(narrow.where(inside).select("index_name"))
            .where(F.col("index_name").isNotNull()).distinct().checkpoint(eager=True)
        )
        indices = touched.count()
        theirs = narrow.join(touched, "index_name", "left_semi")

        def full_frames(span: DataFrame) -> bool:
            return span.groupBy("index_name").count().where(F.col("count") >= TAIL_LINES).count() == indices

        low = _widen(below, lambda end: full_frames(theirs.where((seq < first) & (seq >= end))))
        earlier = theirs.where(seq < first) if low is None else theirs.where((seq < first) & (seq >= low))
        later = theirs.where(seq >= stop)
        ahead = [e for e in above if e >= stop]
        if ahead:
            later = later.where(seq <= _widen(ahead, lambda end: full_frames(theirs.where((seq >= stop) & (seq <= end)))))
        known = _nearest_lines(earlier, latest=True).unionByName(filled.select(*_WINDOW_COLUMNS)).checkpoint(eager=True)
        measured = market.indicators(known.unionByName(_nearest_lines(later, latest=False)))

        # The state that the next batch starts from, wherever the stretch reaches into it.
        tails = self.spark.read.parquet(self._path("tails", last)).where(~inside)
        tails = tails.join(known.select("seq"), "seq", "left_anti").select(*_WINDOW_COLUMNS).unionByName(known)
        end = self.spark.read.parquet(self._path("carry", last)).where(~inside)
        return self._commit(Commit(last.batch + 1, uuid.uuid4().hex[:12], last.max_seq, late=True), {
            "lines": late,
            "history": filled,
            "indicators": measured.where(seq >= first),
            "tails": _nearest_lines(tails, latest=True),
            "carry": _last_line(filled.unionByName(end)),
        })
