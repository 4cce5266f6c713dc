"""Conversations rebuilt from messages that quote each other.

Mail and forum replies carry what they answer as quoted lines, often nested.
The quoted passages are normalised, hashed and joined to the messages they
come from; following these links up gives the conversation of each message
and its turn, and the text is left without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from conflictlake.llm.common import text_of
from conflictlake.session import shared_root

#: Lines that may introduce a quotation.
ATTRIBUTION = r"^\s*(On|Am|Le|El)\b.*:\s*$"
#: Characters with which a quoted line names the message it comes from by itself. A shorter one needs the next
#: line too; where it is all that is quoted, it counts if nothing surer is found.
LINE_CHARS = 40
#: Rank of a passage named by a short line alone.
LONE_LINE = 3


def quote_levels(text: Column) -> Column:
    """The lines of a message as (level, line): how deep each is quoted, and what it says."""
    marks = r"^(?:[ \t]*>)+"
    return F.transform(F.split(text, r"\r?\n", -1), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, marks, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, marks + "[ ]?", "").alias("line")))


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _joined(lines: Column) -> Column:
    return F.array_join(F.transform(lines, lambda x: x["line"]), "\n")


def _own_text(rows: DataFrame) -> DataFrame:
    """Add ``own``: the unquoted lines, without those that introduce a quotation.

    Such a line is followed by a deeper quote; others that look like it are text.
    """
    filled = F.filter(F.transform("lines", lambda x, i: F.struct(i.alias("at"), x["level"].alias("level"), x["line"].alias("line"))),
                      lambda x: (x["level"] > 0) | (F.trim(x["line"]) != ""))
    follows = F.arrays_zip("filled", F.slice("filled", 2, F.greatest(F.size("filled"), F.lit(1))).alias("next"))
    heads = F.filter("follows", lambda x: (x["filled"]["level"] == 0) & (x["next"]["level"] > 0)
                     & x["filled"]["line"].rlike(ATTRIBUTION))
    return (rows.withColumn("filled", filled).withColumn("follows", follows)
            .withColumn("heads", F.transform(heads, lambda x: x["filled"]["at"]))
            .withColumn("own", _joined(F.filter("lines", lambda x, i: (x["level"] == 0) & ~F.array_contains("heads", i))))
            .drop("filled", "follows", "heads"))


def _passages(rows: DataFrame) -> DataFrame:
    """(id, level, h, rank): hashes that can name the passage at each quote level, the surest first.

    A passage is named with what it quotes, alone, or by a line. Lines that may
    introduce a quotation count only where there is nothing else, since
    whoever quotes a message may cut what it quoted.
    """
    def at(level: Column) -> Column:
        here = F.filter("lines", lambda x: x["level"] == level)
        return F.coalesce(F.nullif(_normal(_joined(F.filter(here, lambda x: ~x["line"].rlike(ATTRIBUTION)))), F.lit("")),
                          _normal(_joined(here)))

    each = rows.select("id", "lines", F.explode(F.array_distinct(F.transform("lines", lambda x: x["level"]))).alias("level"))
    said = each.select("id", "level", at(F.col("level")).alias("said"), at(F.col("level") + 1).alias("quoted"), F.filter(
        F.transform(F.filter("lines", lambda x: (x["level"] == F.col("level")) & ~x["line"].rlike(ATTRIBUTION)),
                    lambda x: _normal(x["line"])), lambda x: x != "").alias("line")).filter("said != ''")
    pairs = F.arrays_zip("line", F.slice("line", 2, F.greatest(F.size("line"), F.lit(1))).alias("next"))
    by_line = F.transform(pairs, lambda x: F.when(F.length(x["line"]) >= LINE_CHARS, F.xxhash64(F.lit(2), x["line"])).when(
        x["next"].isNotNull(), F.xxhash64(F.lit(2), x["line"], x["next"])))
    short = F.filter("line", lambda x: (F.length(x) < LINE_CHARS) & ((F.col("level") == 0) | (F.size("line") == 1)))
    names = F.concat(F.array(F.struct(F.lit(0).alias("rank"), F.xxhash64(F.lit(0), "said", "quoted").alias("h")),
                             F.struct(F.lit(1).alias("rank"), F.xxhash64(F.lit(1), "said").alias("h"))),
                     F.transform(F.array_distinct(F.array_compact(by_line)),
                                 lambda h: F.struct(F.lit(2).alias("rank"), h.alias("h"))),
                     F.transform(F.array_distinct(short),
                                 lambda x: F.struct(F.lit(LONE_LINE).alias("rank"), F.xxhash64(F.lit(3), x).alias("h"))))
    return said.select("id", "level", F.explode(names).alias("n")).select("id", "level", "n.h", "n.rank")


def _latest_sources(passages: DataFrame) -> DataFrame:
    """The quoted passages with ``source``: the latest message before that says the same.

    Messages and quotes of one hash are read in the order of their ids. They are
    dealt out by ranges of hash and id, so a passage that very many messages
    share is spread over tasks; each range then takes over the last message of
    those before it.
    """
    source = F.when(F.col("level") == 0, F.col("id"))
    dealt = (passages.repartitionByRange("h", "id").withColumn("range", F.spark_partition_id())
             .withColumn("said_by", source).checkpoint())
    # Only the first and last hash of a range can go on in another one.
    ends = dealt.groupBy("range").agg(F.min("h").alias("a"), F.max("h").alias("b")).select(
        F.explode(F.array("a", "b")).alias("h")).distinct()
    before = W.partitionBy("h").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    carried = (dealt.join(F.broadcast(ends), "h").groupBy("h", "range").agg(F.max("said_by").alias("last"))
               .select("h", "range", F.max("last").over(before).alias("carried")).filter("carried is not null"))
    so_far = W.partitionBy("range", "h").orderBy("id", F.col("level") == 0).rowsBetween(W.unboundedPreceding, 0)
    return (dealt.withColumn("seen", F.last("said_by", True).over(so_far)).filter("level > 0")
            .join(F.broadcast(carried), ["h", "range"], "left")
            .select("id", "level", "rank", F.coalesce("seen", "carried").alias("source")).filter("source is not null"))


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Each message's place: (message_id, conversation_id, reply_to, turn, text).

    Ids grow with time. A message answers the one that its least deeply quoted
    known passage comes from; of several that say the same, the latest before
    it. A short line quoted alone counts last. ``conversation_id`` is the id at the start of
    that chain and ``turn`` the number of replies since, so ordering by
    conversation, turn and id puts every reply after what it answers. Messages
    that quote nothing known start a conversation. Rows without an id start
    one too, with no id; missing texts are empty; rows that repeat an id share
    their place.
    """
    shared_root(messages.sparkSession)
    parsed = messages.select(F.col(id_col).alias("id"), quote_levels(text_of(text_col)).alias("lines"))
    # Of the sources that lines name, the one named by most of them.
    replies = (_latest_sources(_passages(parsed.filter("id is not null"))).groupBy("id", "level", "rank", "source").count()
               .groupBy("id").agg(F.max(F.struct(F.col("rank") < LONE_LINE, -F.col("level"), -F.col("rank"), "count", "source")).alias("m"))
               .select("id", F.col("m.source").alias("reply_to")).checkpoint())

    # Each round doubles the steps taken towards the start of the conversation; who has arrived takes no more part.
    above = replies.select("id", F.col("reply_to").alias("top"), F.lit(1).alias("turn"), F.lit(True).alias("moving"))
    while not above.filter("moving").isEmpty():
        more = above.select(F.col("id").alias("i"), F.col("top").alias("next"), F.col("turn").alias("steps"),
                            F.col("moving").alias("on"))
        above = above.filter("moving").join(more, F.col("top") == F.col("i"), "left").select(
            "id", F.coalesce("next", "top").alias("top"), (F.col("turn") + F.coalesce("steps", F.lit(0))).alias("turn"),
            F.coalesce("on", F.lit(False)).alias("moving")).unionByName(above.filter("not moving")).checkpoint()
    place = above.drop("moving").join(replies, "id").withColumnRenamed("id", "i")
    return _own_text(parsed).select("id", "own").join(place, F.col("id") == F.col("i"), "left").select(
        F.col("id").alias("message_id"), F.coalesce("top", "id").alias("conversation_id"), "reply_to",
        F.coalesce("turn", F.lit(0)).alias("turn"), F.trim(F.regexp_replace("own", r"^\s+|\s+$", "")).alias("text"))
