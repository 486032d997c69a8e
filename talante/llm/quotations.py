"""Reconstruct conversations from messages that quote each other, as in mailing lists and forums.

A paragraph's quote level is the number of `>` markers prefixing its lines; level 0 is original
text. Each paragraph, and each of its longer lines and sentences, is normalized and hashed, so a
quotation still matches after truncation, rewrapping or changes in case and punctuation.

Messages must have `message_id`, `role`, `text` and a `sent` time of any orderable type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import materialize
from talante.operators.ranking import with_running_max

MIN_CHARS = 20
MAX_TURNS = 64

# Only LF terminates a line. A paragraph is a run of consecutive lines with the same quote prefix.
_PARAGRAPH_PATTERN = r"(?md)^([> \t]*+)\S.*+(?:\n\1[^>\s].*+)*+"
_QUOTED_LINE_PATTERN = r"(?md)^[ \t]*+>.*+\n?"
_ATTRIBUTION_PATTERN = (
    r"(?md)^(?=.*\b(?:wrote|escribió|a écrit|schrieb)\b).*:\s*\n(?=[ \t]*+>)"
)


def strip_quotations(text: Column) -> Column:
    """Remove quoted lines and their attribution lines. Null becomes an empty string."""
    unquoted = F.regexp_replace(_strip_attributions(text), _QUOTED_LINE_PATTERN, "")
    return F.btrim(unquoted, F.lit(" \t\r\n"))


def passages(messages: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Split messages into passages, each with a quote `level`, `hash` and `weight` in characters."""
    paragraphs = F.regexp_extract_all(
        _strip_attributions(F.col("text")), F.lit(_PARAGRAPH_PATTERN), 0
    )
    parts = F.concat(F.split("paragraph", r"\n"), F.split("paragraph", r"[.!?…]\s"))
    long_parts = F.filter(
        F.transform(parts, _normalize), lambda part: F.length(part) >= min_chars
    )
    quote_prefix = F.regexp_extract("paragraph", r"^[> \t]*", 0)
    return (
        messages.select("message_id", "sent", F.explode(paragraphs).alias("paragraph"))
        .withColumn("level", F.regexp_count(quote_prefix, F.lit(">")))
        .withColumn(
            "passage",
            F.explode(
                F.array_union(long_parts, F.array(_normalize(F.col("paragraph"))))
            ),
        )
        .filter("passage != ''")
        .selectExpr(
            "message_id",
            "sent",
            "level",
            "xxhash64(passage) AS hash",
            "length(passage) AS weight",
        )
    )


def find_replies(messages: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the `parent_id` and `quote_level` of each message that quotes an earlier one.

    Each quoted passage is matched to the latest earlier message that contains it unquoted. The
    parent is the message with the most matched characters at the lowest quote level with a match,
    so a missing direct parent falls back to the previous ancestor. Ties go to the later message.
    """
    message_key = F.struct("sent", "message_id")
    is_original = F.col("level") == 0
    # As-of join via a single range-partitioned sort, which avoids skew even when a passage appears
    # in every message.
    events = passages(messages, min_chars).select(
        F.struct(
            "hash", message_key.alias("message"), is_original.alias("is_own")
        ).alias("event"),
        F.when(is_original, F.struct("hash", message_key.alias("message"))).alias(
            "written"
        ),
        "level",
        "weight",
    )
    parent_candidates = (
        with_running_max(materialize(events), "written", "event", into="source")
        .filter("level > 0 AND source.hash = event.hash")
        .groupBy(
            F.col("event.message").alias("reply"), F.col("source.message"), "level"
        )
        .agg(F.sum("weight").alias("weight"))
    )
    best_candidate = F.max(
        F.struct(-F.col("level"), "weight", "message", "level")
    ).alias("best")
    parents = parent_candidates.groupBy("reply").agg(best_candidate)
    return parents.selectExpr(
        "reply.*", "best.message.message_id AS parent_id", "best.level AS quote_level"
    )


def build_conversations(messages: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Assign each message a zero-based `turn` in a conversation keyed by its first message's id.

    Returns `conversation_id`, `turn`, `message_id`, `parent_id`, `quote_level`, `role` and `text`
    with quotations removed. The first reply to a message continues its conversation. Other replies
    start new ones, so every turn is a reply to the previous turn.

    Messages are ordered by `sent` (nulls first), then by id. Rows are deduplicated by id, keeping
    the earliest. Rows with a null id are not linked and get a null `conversation_id`. Other input
    columns are ignored.
    """
    messages = messages.select("message_id", "sent", "role", "text")
    versions = messages.dropna(subset="message_id").groupBy("message_id")
    earliest = versions.agg(F.min(F.struct("sent", "role", "text")).alias("earliest"))
    deduplicated = materialize(earliest.select("message_id", "earliest.*"))
    replies = materialize(find_replies(deduplicated, min_chars))
    first_reply = F.min(F.struct("quote_level", "sent", "message_id"))["message_id"]
    turns = _resolve_turns(
        replies.groupBy("parent_id").agg(first_reply.alias("message_id"))
    )
    replies_with_turns = replies.drop("sent").join(turns, "message_id", "left")
    return (
        deduplicated.join(replies_with_turns, "message_id", "left")
        .unionByName(messages.filter("message_id IS NULL"), allowMissingColumns=True)
        .select(
            F.coalesce("head", "message_id").alias("conversation_id"),
            F.coalesce("turn", F.lit(0)).alias("turn"),
            "message_id",
            "parent_id",
            "quote_level",
            "role",
            strip_quotations(F.col("text")).alias("text"),
        )
    )


def format_transcripts(turns: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Render conversations as ChatML, split into parts of at most `max_turns` turns.

    Returns `conversation_id`, `part`, `replies_to` (the parent of the part's first message),
    `message_ids` and `text`. A null role defaults to `user`, and each message with a null id
    becomes a separate conversation.
    """
    role = F.coalesce("role", F.lit("user"))
    rendered = F.format_string("<|im_start|>%s\n%s<|im_end|>\n", role, "text").alias(
        "text"
    )
    entries = turns.select(
        "conversation_id",
        F.floor(F.col("turn") / max_turns).alias("part"),
        F.struct("turn", "message_id", "parent_id", rendered).alias("entry"),
    )
    parts = entries.dropna(subset="conversation_id").groupBy("conversation_id", "part")
    singletons = entries.filter("conversation_id IS NULL").withColumn(
        "entry", F.array("entry")
    )
    return (
        parts.agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .union(singletons)
        .selectExpr(
            "conversation_id",
            "part",
            "entries[0].parent_id AS replies_to",
            "entries.message_id AS message_ids",
            "array_join(entries.text, '') AS text",
        )
    )


def _strip_attributions(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ATTRIBUTION_PATTERN, "")


def _normalize(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _resolve_turns(edges: DataFrame) -> DataFrame:
    """Find the `head` of each message's reply chain and the distance to it (`turn`).

    Uses pointer jumping, so each iteration doubles the distance covered.
    """
    pointers = edges.selectExpr(
        "message_id", "parent_id AS head", "1L AS turn", "false AS arrived"
    )
    while True:
        pointers = materialize(pointers)
        unresolved = pointers.filter("NOT arrived")
        if not unresolved.count():
            return pointers.drop("arrived")
        ancestors = pointers.select(
            F.col("message_id").alias("head"), F.struct("*").alias("ahead")
        )
        updated = unresolved.join(ancestors, "head", "left").selectExpr(
            "message_id",
            "coalesce(ahead.head, head) AS head",
            "turn + coalesce(ahead.turn, 0) AS turn",
            "coalesce(ahead.arrived, true) AS arrived",
        )
        pointers = (
            pointers.filter("arrived").unionByName(updated).repartition("message_id")
        )
