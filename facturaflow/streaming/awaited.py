"""Answer each arriving key once, as soon as its portal page is there.

Keys and pages arrive as streams and meet in state that Spark keeps for a few keys at a time. So no
batch reads earlier results, and a key whose page failed or never came is asked for again
when its timer runs out, not when the next run happens to begin.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K
from facturaflow.plans.reconcile import BARE_SQL
from facturaflow.session import scratch_path
from facturaflow.sources.tables import stream_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

EVENTS = "cufe string, step string, tries int"
#: Places in the state of a key.
WANTED, DONE, TRIES, SEEN, REGISTERED, DUE = range(6)
#: Steps of a key: its page is wanted, it was judged, or it was given up.
ASK, FOUND, NOT_FOUND, GIVEN_UP = "ask", "found", "not_found", "given_up"


#: Keys share state in so many parts. Each call for state takes longer than the work on a key, so
#: calls must not grow with the keys. A stream keeps this number for as long as its checkpoint.
PARTS = 1 << 15


class AwaitedKeys(StatefulProcessor):
    """State of the keys in one part, as JSON: for each whether it was asked for, whether it has
    been answered, how often it was asked for, its latest page's time and verdict, and when to ask again.

    ``timer`` is the earliest timer, never later than the first key is due.
    """

    def __init__(self, retry_after: float, tries: int):
        self.retry_after, self.tries = int(retry_after * 1000), tries

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("keys", "keys string, timer long")

    def load(self) -> tuple[dict[str, list], int | None]:
        text, timer = self.state.get() or ("{}", None)
        return json.loads(text), timer

    def store(self, keys: dict[str, list], timer: int | None) -> None:
        due = min((k[DUE] for k in keys.values() if k[DUE] is not None), default=None)
        if due is not None and (timer is None or due < timer):
            self.handle.registerTimer(due)
            timer = due
        self.state.update((json.dumps(keys), timer))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        keys, timer = self.load()
        met, new = {}, set()
        for row in rows:
            one = met[row.cufe] = keys.setdefault(row.cufe, [False, False, 0, None, None, None])
            if row.seen is None:
                if not one[WANTED]:
                    new.add(row.cufe)
                one[WANTED] = True
            elif one[SEEN] is None or (row.seen, row.registered) > (one[SEEN], one[REGISTERED]):
                one[SEEN], one[REGISTERED] = row.seen, row.registered
        for cufe, one in met.items():
            if one[WANTED] and not one[DONE] and one[REGISTERED] is not None:
                one[DONE], one[DUE] = True, None
                yield Row(cufe=cufe, step=FOUND if one[REGISTERED] else NOT_FOUND, tries=one[TRIES])
            elif cufe in new and not one[DONE]:
                one[TRIES], one[DUE] = 1, timerValues.getCurrentProcessingTimeInMs() + self.retry_after
                yield Row(cufe=cufe, step=ASK, tries=1)
        self.store(keys, timer)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        keys, timer = self.load()
        now = timerValues.getCurrentProcessingTimeInMs()
        for cufe, one in keys.items():
            if one[DUE] is None or one[DUE] > now:
                continue
            if one[TRIES] >= self.tries:
                one[DUE] = None  # a later page still answers it
                yield Row(cufe=cufe, step=GIVEN_UP, tries=one[TRIES])
            else:
                one[TRIES], one[DUE] = one[TRIES] + 1, now + self.retry_after
                yield Row(cufe=cufe, step=ASK, tries=one[TRIES])
        self.store(keys, None if timer is None or timer <= now else timer)

    def close(self) -> None:
        pass


def await_verdicts(keys: DataFrame, pages: DataFrame, retry_after: float = 3600.0, tries: int = 5) -> DataFrame:
    """What happens to each key of the stream ``keys`` (cufe, as typed), with ``pages`` arriving.

    A row with the step ``ask`` says that the key's lookup page is to be fetched, at first
    and again ``retry_after`` seconds after each try; ``found`` and ``not_found`` come
    once for each bare key. A key that comes again is not asked for or answered again. Pages
    with another status than 200 don't count, and of several the latest does; of equally late ones, one
    that shows the document. The session needs the RocksDB state store, which
    :func:`facturaflow.session.build_session` sets.
    """
    url_key = F.regexp_extract("url", r"FacturasPorCUFE\?chFE=FE([^&]*)", 1)
    flags = docs.page_flags("body")
    time_of = F.unix_micros(F.col("fetched_at").cast("timestamp")).cast("double")
    seen = pages.filter("status = 200").select(url_key.alias("cufe"), time_of.alias("seen"),
                                               flags["basic"].alias("registered"))
    wanted = keys.select(K.bare_key("cufe").alias("cufe"), F.lit(None).cast("double").alias("seen"),
                         F.lit(None).cast("boolean").alias("registered"))
    return (wanted.union(seen).filter("cufe <> ''")
            .withColumn("part", F.pmod(F.xxhash64("cufe"), F.lit(PARTS))).groupBy("part")
            .transformWithState(AwaitedKeys(retry_after, tries), EVENTS, "append", "processingTime"))


def await_verdicts_query(spark: SparkSession, root: str) -> DataFrame:
    """What is known of each worklist key once all its pages have arrived: found, not found, or
    its page still wanted."""
    out = scratch_path(spark, "awaited_keys")
    own = spark.newSession()  # timers need this state store, whatever the caller's session uses
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    events = await_verdicts(stream_table(own, root, "worklist"), stream_table(own, root, "portal_pages"))
    # timers keep a stream going for as long as they may run out, so this takes one batch of all there is
    query = (events.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(once=True).start(f"{out}/events"))
    query.awaitTermination()
    return spark.read.schema(EVENTS).parquet(f"{out}/events")


# ---------------------------------------------------------------- reference SQL (DuckDB)

AWAIT_VERDICTS_SQL = f"""
WITH k AS (SELECT DISTINCT {BARE_SQL.format(c='cufe')} AS cufe FROM worklist WHERE cufe IS NOT NULL),
p AS (SELECT regexp_extract(url, 'FacturasPorCUFE\\?chFE=FE([^&]*)', 1) AS cufe,
             arg_max(coalesce(contains(body, 'FACTURA') OR contains(body, 'NOTA'), false), (fetched_at, coalesce(contains(body, 'FACTURA') OR contains(body, 'NOTA'), false))) AS shown
      FROM portal_pages WHERE status = 200 GROUP BY 1)
SELECT k.cufe, CASE WHEN shown THEN 'found' WHEN NOT shown THEN 'not_found' ELSE 'ask' END AS step,
       CASE WHEN shown IS NULL THEN 1 ELSE 0 END AS tries
FROM k LEFT JOIN p USING (cufe) WHERE k.cufe <> ''
"""
