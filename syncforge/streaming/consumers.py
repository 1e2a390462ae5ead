"""The central consumer: change topics, read as a stream, kept as a ledger from which every central table follows.

Each micro-batch adds one part to the ledger: its messages with what became of
them.  That write is the batch's only commit, for all tables at once.  It comes
before the stream stores its progress, and a repeated batch replaces its own
part, so a stop at any point loses and repeats nothing.

* Clinical topics are applied leniently: an invalid message is rejected with a
  reason and the rest go through.
* Operational topics are applied in batches of fixed size, in the order of
  arrival.  One invalid message quarantines its whole batch.

The result never depends on files or micro-batches.  A message that arrives
later than newer ones of its topic still takes its place: the outcomes that it
changes are written again, and the newest entry of a message counts.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncforge.functions.codec import typed_columns, with_decoded
from syncforge.operators import merge as m
from syncforge.operators import outcomes as oc
from syncforge.operators import validate as v
from syncforge.operators.extract import wall_time
from syncforge.operators.ordering import global_rank
from syncforge.sources.parts import no_rows, read_parts, replace_partitions, write_part
from syncforge.specs import BUSINESS_KEY, OPERATIONAL_TOPICS, REGISTRY, VERSION_LOG

ATOMIC_BATCH = 200
TABLES_AT_ONCE = 4
QUARANTINED, WAITING = "quarantined", "waiting"
# An entry of the ledger.  ``place`` is the message's turn: its offset, or its rank among operational messages.
_ENTRY = {"topic": "string", "offset": "bigint", "timestamp": "timestamp_ntz", "place": "bigint", "batch": "bigint",
          "outcome": "string", "reason": "string", "key": "array<bigint>", "status": "int", "status_present": "boolean",
          "applies": "boolean", "fields": "map<string,string>", "value": "binary", "revised": "boolean"}
LEDGER_DDL = ", ".join(f"`{c}` {t}" for c, t in (_ENTRY | {"run": "bigint", "step": "int"}).items())
AUDIT_DDL = ("topic string, `offset` bigint, record_id string, db_status string, result string, missing array<string>, run bigint")


class NewMessages:
    """Tells new messages from repeated ones by the newest offset of each topic.

    Only a topic whose batch starts at or before its newest stored offset is
    compared with the stored messages, and only over the batch's offsets.
    """

    def __init__(self, stored: Callable[[int], DataFrame]) -> None:
        self._stored = stored  # topic and offset of the messages stored before a batch
        self._newest: dict[str, int] = {}
        self._next: int | None = None
        self.late: list[str] = []

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's messages that no earlier one had, once each; ``late`` then lists topics with older ones."""
        return self.among(once_each(batch), batch_id)

    def among(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The same for a batch that has each message once.  It is read twice."""
        stored = self._stored(batch_id)
        if self._next != batch_id:  # a new process, or a repeated batch
            self._newest = dict(map(tuple, stored.groupBy("topic").agg(F.max("offset")).collect()))
        spans = messages.groupBy("topic").agg(F.min("offset"), F.max("offset")).collect()
        late = {t: (low, high) for t, low, high in spans if low <= self._newest.get(t, -1)}
        if late:
            offsets = F.col("offset").between(min(low for low, _ in late.values()), max(high for _, high in late.values()))
            seen = stored.where(F.col("topic").isin(list(late)) & offsets).select("topic", "offset")
            messages = messages.join(seen, ["topic", "offset"], "left_anti")
        self._newest |= {t: max(high, self._newest.get(t, -1)) for t, _, high in spans}
        self._next, self.late = batch_id + 1, list(late)
        return messages


def once_each(batch: DataFrame) -> DataFrame:
    """The batch without repeated messages."""
    # This sorts the messages; numbers are compared much faster than topic names, so offsets come first.
    # Few are repeated, so they are brought together first: looking for them before that would sort them twice.
    return batch.repartition("offset", "topic").dropDuplicates(["offset", "topic"])


def _alone() -> Column:
    """The offset of a message whose key is incomplete: it matches no row and makes one of its own."""
    return F.when(F.exists("key", lambda k: k.isNull()), F.col("offset")).alias("alone")


def _position(row=None) -> Column:
    """Where an operational message stands: by arrival, then topic and offset."""
    if row is None:
        return F.struct("timestamp", "topic", "offset")
    return F.struct(wall_time(row[0]).alias("timestamp"), F.lit(row[1]).alias("topic"), F.lit(row[2]).cast("bigint").alias("offset"))


class CentralConsumer:
    """Keeps the ledger in ``out`` and derives outcomes, quarantine and central tables from it.

    ``initial`` has rows that central tables held before all messages, by
    topic.  It must be the same in every process that works on ``out``.
    """

    def __init__(self, spark: SparkSession, out: str, initial: dict[str, DataFrame] | None = None,
                 batch_size: int = ATOMIC_BATCH) -> None:
        self.spark, self.out, self.initial, self.batch_size = spark, out, initial or {}, batch_size
        self._new = NewMessages(lambda run: self._entries().where(F.col("run") < run).select("topic", "offset"))

    # ------------------------------------------------------------ the ledger

    def _entries(self) -> DataFrame:
        return read_parts(self.spark, f"{self.out}/ledger", LEDGER_DDL)

    def rows(self, before: int | None = None) -> DataFrame:
        """The newest entry of each message (of those before a run)."""
        entries = self._entries()
        if before is not None:
            entries = entries.where(F.col("run") < before)
        later = entries.where("revised").select(F.col("topic").alias("t"), F.col("offset").alias("o"),
                                                F.struct("run", "step").alias("at"))
        replaced = (F.col("topic") == F.col("t")) & (F.col("offset") == F.col("o")) & (F.struct("run", "step") < F.col("at"))
        return entries.join(later, replaced, "left_anti")

    def _write(self, parts: list[DataFrame], run: int, step: int = 0) -> None:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part, allowMissingColumns=True)
        rows = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in _ENTRY.items()])
        write_part(rows, f"{self.out}/ledger", run=run, step=step)

    def _write_between(self, parts: list[DataFrame]) -> None:
        """Add entries that come from no micro-batch, after the last one."""
        run, step = self.last_entry()
        self._write(parts, run, step + 1)

    def last_entry(self) -> tuple[int, int]:
        """Run and step of the newest entries; (-1, 0) in an empty ledger."""
        return tuple(self._entries().agg(F.max(F.struct("run", "step"))).first()[0] or (-1, 0))

    # ---------------------------------------------------------- micro-batches

    def process(self, batch: DataFrame, run: int) -> None:
        """Apply micro-batch number ``run``."""
        # Reading the stream's files again costs more than reading what is kept of them, so all else starts from that.
        # A valid clinical message is never decoded again, so its bytes aren't kept.
        operational = F.col("topic").isin(OPERATIONAL_TOPICS)
        decoded = oc.addressed(with_decoded(once_each(batch)))
        decoded = decoded.withColumn("value", F.when(operational | F.col("reason").isNotNull(), F.col("value"))).drop("partition").persist()
        messages = self._new.among(decoded, run)
        if self._new.late:
            messages = messages.persist()
        parts = self._clinical(messages.where(~operational), run)
        parts += self._operational(messages.where(operational), self.rows(before=run))
        self._write(parts, run)
        write_part(v.missing_field_audit(messages), f"{self.out}/audit", run=run)
        messages.unpersist()
        decoded.unpersist()

    def _clinical(self, messages: DataFrame, run: int) -> list[DataFrame]:
        messages = messages.withColumns({"place": F.col("offset"), "revised": F.lit(False)})
        bad = messages.where("reason is not null").withColumn("outcome", F.lit(m.REJECT))
        good = messages.where("reason is null")
        narrow = ["topic", "offset", "key", "status", "status_present"]
        # Earlier messages of the same rows: all for a late topic, else those that were applied, which tell enough.
        late = F.col("topic").isin(self._new.late)
        merged = F.col("reason").isNull() | F.col("reason").isin(m.FROZEN_ROW, m.NULL_STATUS)
        past = (self.rows(before=run).where(~F.col("topic").isin(OPERATIONAL_TOPICS) & merged)
                .where(F.col("outcome").isin(*oc.APPLIED) | late)
                .join(good.select("topic", "key").distinct(), ["topic", "key"], "left_semi")
                .select(*narrow, F.struct("outcome", "reason").alias("was")))
        kind = past.schema["was"].dataType
        rows = good.select(*narrow, F.lit(None).cast(kind).alias("was")).unionByName(past)
        stored = [df.select(F.lit(t).alias("topic"), F.array(*REGISTRY[t].key_cols).alias("key"), F.col("DbStatus").alias("status"))
                  for t, df in self.initial.items()]
        labelled = oc.clinical_outcomes(rows, stored=_union(stored)).select("topic", "offset", "was", "outcome", "reason")
        new = _joined(good.drop("reason"), labelled.where("was is null").drop("was"))
        parts = [bad, new.drop("value")]
        if self._new.late:
            changed = labelled.where("was is not null").where(~F.col("was").eqNullSafe(F.struct("outcome", "reason")))
            again = self.rows(before=run).drop("outcome", "reason").join(changed.drop("was"), ["topic", "offset"])
            parts.append(again.withColumn("revised", F.lit(True)))
        return parts

    def _operational(self, messages: DataFrame, past: DataFrame, ended: bool = False) -> list[DataFrame]:
        """Entries of new messages and of those whose batch changes with them.

        These are the last, unfilled batch and, if a message arrives late, all
        batches from its own on.
        """
        past = past.where(F.col("topic").isin(OPERATIONAL_TOPICS))
        first = messages.agg(F.min(_position()).alias("first")).first()[0]
        if first is None and not ended:
            return []
        before = past if first is None else past.where(_position() < _position(first))
        batch = before.count() // self.batch_size + 1
        again = past.where(F.col("batch") >= batch).withColumn("revised", F.lit(True))
        columns = [c for c in _ENTRY if c not in ("place", "batch", "outcome")]
        rows = messages.withColumn("revised", F.lit(False)).select(*columns).unionByName(again.select(*columns))
        start = (batch - 1) * self.batch_size
        # Only what decides is sorted and compared; the messages themselves join the result.
        ranked = global_rank(rows.select("timestamp", "topic", "offset", "key", "applies", F.col("reason").isNotNull().alias("bad")),
                             ["timestamp", "topic", "offset"], name="place").withColumn("place", F.col("place") + start)
        ranked = ranked.withColumn("batch", F.floor(F.col("place") / self.batch_size).cast("bigint") + 1)
        # No batch has more than batch_size messages, so this grouping has no hot key.
        batches = ranked.groupBy("batch").agg(F.bool_or("bad").alias("failed"),
                                              ((F.count(F.lit(1)) == self.batch_size) | ended).alias("full"))
        ranked = ranked.join(batches, "batch")
        held = F.when(~F.col("full"), WAITING).when(F.col("failed"), QUARANTINED)
        known = past.where((F.col("batch") < batch) & (F.col("outcome") == m.INSERT)).select("topic", "key")
        applied = oc.operational_outcomes(ranked.where(held.isNull()), known)
        decided = ["topic", "offset", "place", "batch", "outcome"]
        kept = ranked.withColumn("outcome", held).where("outcome is not null")
        return [_joined(rows, kept.select(*decided).unionByName(applied.select(*decided)))]

    # ------------------------------------------------------------ between runs

    def finish(self) -> None:
        """Apply the last, unfilled operational batch, as the log has ended.  Should messages follow, they still join it."""
        if not self.rows().where(F.col("outcome") == WAITING).isEmpty():
            self._write_between(self._operational(no_rows(self.spark, LEDGER_DDL), self.rows(), ended=True))

    def replay(self, corrections: DataFrame) -> None:
        """Apply quarantined batches whose messages are all valid once ``corrections`` replace their values.

        A released batch takes its original place among the applied ones.  Only
        rows that it touches are decided anew.  Other batches stay in quarantine.
        """
        rows = self.rows().where(F.col("topic").isin(OPERATIONAL_TOPICS))
        held = rows.where(F.col("outcome") == QUARANTINED)
        place = ["topic", "offset", "timestamp", "place", "batch"]
        # The ledger has all other messages decoded already.
        mended = held.select(*place).join(corrections.where("value is not null").select("topic", "offset", "value"), ["topic", "offset"])
        mended = oc.addressed(with_decoded(mended)).persist()
        failing = held.where("reason is not null").select("topic", "offset", "batch").join(
            mended.select("topic", "offset"), ["topic", "offset"], "left_anti").select("batch")
        failing = failing.unionByName(mended.where("reason is not null").select("batch")).distinct()
        free = held.select("batch").distinct().join(failing, "batch", "left_anti")
        better = mended.drop("valid")
        released = (held.select(*better.columns).join(better.select("topic", "offset"), ["topic", "offset"], "left_anti")
                    .unionByName(better).join(free, "batch").persist())
        if not released.isEmpty():
            around = rows.where(F.col("outcome").isin(*oc.APPLIED)).join(
                released.select("topic", "key").distinct(), ["topic", "key"], "left_semi")
            both = released.unionByName(around.select(*released.columns))
            self._write_between([oc.operational_outcomes(both).withColumn("revised", F.lit(True))])
        released.unpersist()
        mended.unpersist()

    # ---------------------------------------------------------------- results

    def outcomes(self) -> DataFrame:
        return self.rows().select("batch", "topic", "offset", "outcome", "reason")

    def quarantined(self) -> DataFrame:
        """Rejected messages, and those of failed batches; ``reason`` is null for a valid one."""
        return self.rows().where(F.col("outcome").isin(QUARANTINED, m.REJECT)).select(
            "batch", "topic", "offset", "timestamp", "reason", "value")

    def audit(self) -> DataFrame:
        return read_parts(self.spark, f"{self.out}/audit", AUDIT_DDL).drop("run")

    def _deciding(self, touched: dict[str, set[int]], everywhere: bool) -> DataFrame:
        """The applied messages that central tables take their rows from, for all tables in one pass.

        These are the last message of each row, and the first where the table
        keeps some of its fields.  ``touched`` has the sites by topic; other
        sites are left out unless all count.
        """
        sites = F.lit(False)
        for topic, found in touched.items():
            here = F.lit(True) if everywhere else F.try_element_at("key", F.lit(-1)).isin(sorted(found - {None}))
            sites = sites | ((F.col("topic") == topic) & here)
        applied = self.rows().where(F.col("outcome").isin(*oc.APPLIED) & sites)
        keeping = F.col("topic").isin([t for t, s in REGISTRY.items() if s.rule == BUSINESS_KEY])
        # Places are unique within a topic, so only they and the keys are grouped.
        row = [F.xxhash64("topic", "key").alias("hash"), "topic", "key", _alone()]
        ends = applied.select(*row, "place").groupBy("hash", "topic", "key", "alone").agg(F.min("place").alias("first"), F.max("place").alias("last"))
        places = F.when(keeping & (F.col("first") < F.col("last")), F.array("first", "last")).otherwise(F.array("last"))
        ends = ends.select("topic", F.explode(places).alias("place"))
        # In order of topics, a table's messages are found without reading all others.
        return (applied.select("topic", "place", "offset", "key", "fields").join(ends.hint("shuffle_hash"), ["place", "topic"])
                .sortWithinPartitions("topic"))

    def central_rows(self, topic: str, sites: list[int] | None = None, applied: DataFrame | None = None) -> DataFrame:
        """The central table of a topic, with the offsets of the messages that created and last changed each row.

        ``applied`` has the messages to take it from, if not all that were applied.
        """
        spec = REGISTRY[topic]
        if applied is None:
            applied = self.rows().where(F.col("outcome").isin(*oc.APPLIED))
        rows = applied.where(F.col("topic") == topic).select(
            "place", "offset", F.struct("key", _alone()).alias("row"), *typed_columns(spec))
        if topic in self.initial:
            row = F.struct(F.array(*[F.col(c).cast("bigint") for c in spec.key_cols]).alias("key"), F.lit(None).cast("bigint").alias("alone"))
            rows = self.initial[topic].select(F.lit(-1).cast("bigint").alias("place"), F.lit(None).cast("bigint").alias("offset"),
                                              row.alias("row"), *spec.names).unionByName(rows)
        if sites is not None:
            rows = rows.where(F.col(spec.location_col).isin(sites))
        kept = ["Id", "CreateDate"] if spec.rule == BUSINESS_KEY else []
        changing = [c for c in spec.names if c not in kept]
        # Equal rows are found by sorting, and numbers are compared much faster than keys.
        merged = rows.groupBy(F.xxhash64("row").alias("hash"), "row").agg(
            F.min_by(F.struct(F.col("offset").alias("first_offset"), *kept), "place").alias("first"),
            F.max_by(F.struct(F.col("offset").alias("last_offset"), *changing), "place").alias("last")).select("first.*", "last.*")
        if spec.rule == VERSION_LOG:
            merged = merged.withColumn("IsSync", F.lit(1))
        return merged.select("first_offset", "last_offset", *spec.names)

    def central(self, topic: str) -> DataFrame:
        return self.central_rows(topic).drop("first_offset", "last_offset")

    def write_tables(self) -> None:
        """Store the central tables under ``central``, partitioned by site, for jobs that don't read the ledger.

        Only sites with changes since the last time are written.  After a stop
        this starts over from there.  A site whose last row is taken back, which
        takes a late message that fails its batch, keeps its old file.
        """
        stored = read_parts(self.spark, f"{self.out}/stored", "topics int, run bigint, step int")
        since = stored.agg(F.max(F.struct("run", "step")).alias("last")).first()[0]
        entries, last = self._entries(), self.last_entry()
        if last == since:
            return
        now = F.struct("run", "step")
        new = entries if since is None else entries.where(now > F.struct(F.lit(since[0]).alias("run"), F.lit(since[1]).alias("step")))
        touched: dict[str, set[int]] = {}
        changed = F.col("outcome").isin(*oc.APPLIED) | (F.col("revised") & F.col("key").isNotNull())
        for topic, site in new.where(changed).select("topic", F.try_element_at("key", F.lit(-1))).distinct().collect():
            touched.setdefault(topic, set()).add(site)

        deciding = self._deciding(touched, everywhere=since is None).persist()

        def write(topic: str) -> None:
            spec = REGISTRY[topic]
            rows = self.central_rows(topic, sorted(touched[topic] - {None}) if since else None, deciding).select(*spec.names)
            replace_partitions(rows.withColumn("site", F.col(spec.location_col)), f"{self.out}/central/{spec.table}", "site")

        # Small tables leave most of a cluster idle, so several are written at once.
        deciding.count()  # so that none of them computes these messages again
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            list(pool.map(write, touched if since else touched.keys() | self.initial.keys()))
        deciding.unpersist()
        write_part(self.spark.range(1).select(F.lit(len(touched)).alias("topics")), f"{self.out}/stored", run=last[0], step=last[1])


def _joined(messages: DataFrame, decided: DataFrame) -> DataFrame:
    """Messages with what was decided about them.

    Whole messages are slow to sort.  The rows about them are short and unique,
    so no task gets many of them, and each keeps its share in memory instead.
    """
    return messages.join(decided.hint("shuffle_hash"), ["offset", "topic"])


def _union(frames: list[DataFrame]) -> DataFrame | None:
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df)
    return out


def run_stream(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None) -> None:
    """Pass the stream's micro-batches to ``handler`` until it ends; by default at the end of the input so far."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()


def consume(stream: DataFrame, out: str, initial: dict[str, DataFrame] | None = None, trigger: dict | None = None,
            batch_size: int = ATOMIC_BATCH, log_ended: bool = False) -> CentralConsumer:
    """Bring the central tables in ``out`` up to date with a stream of change messages.

    The caller names the source, the folder and the trigger.  A later call
    with the same folder, also from another process, goes on where the last
    one stopped.  ``log_ended`` applies the last operational batch though it isn't full.
    """
    consumer = CentralConsumer(stream.sparkSession, out, initial, batch_size)
    run_stream(stream, consumer.process, f"{out}/checkpoint", trigger)
    if log_ended:
        consumer.finish()
    consumer.write_tables()
    return consumer
