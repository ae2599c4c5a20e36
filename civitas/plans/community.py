"""Member ratings, bookmarks and content reports folded from their event logs.

Each fold is written as aggregates over (order key, payload) structs: "the latest
valid event wins" is ``max`` of a struct keyed by (time, id), "the first open
resolution after creation" is ``min`` after a join, and so on. These are partial
aggregates, so a member or target with very many events is reduced map-side
instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.ordering import global_position, group_rank, group_running_sum
from civitas.sources.tables import read_table

TARGET_KINDS = ["dataset", "tool", "connector", "playground"]
REASONS = ["spam", "harassment", "off_topic", "illegal", "inaccurate", "other"]
ACTIONS = ["hide", "keep", "delete", "warn_author"]
AUTO_HIDE_THRESHOLD = 3
TRIPLE = ["user_id", "target_kind", "target_id"]
REPORT_KEY = ["reporter_id", "target_kind", "target_id"]
TARGET = ["target_kind", "target_id"]


def actions(spark: SparkSession, root: str) -> DataFrame:
    """Member actions, one row per action_id (repeats are identical copies)."""
    return read_table(spark, root, "member_actions").dropDuplicates(["action_id"])


# ---------------------------------------------------------------- ratings

def rating_rejection(a: DataFrame) -> Column:
    """Reason a rate/unrate event is ignored, or null when it is valid."""
    aged = F.col("acted_at") >= F.col("account_created_at") + F.expr("INTERVAL 24 HOURS")
    return (F.when(~F.coalesce(F.col("target_kind").isin(TARGET_KINDS), F.lit(False)),
                   F.lit("bad_target_kind"))
            .when(~F.coalesce(aged, F.lit(False)), F.lit("account_too_new"))
            .when((F.col("action") == "rate")
                  & ~F.coalesce(F.col("score").between(1, 5), F.lit(False)), F.lit("bad_score")))


def valid_rating_events(a: DataFrame) -> DataFrame:
    r = a.where(F.col("action").isin("rate", "unrate"))
    return r.where(rating_rejection(r).isNull())


def rejected_rating_events(spark: SparkSession, root: str) -> DataFrame:
    """Rate/unrate events that are ignored, with the reason."""
    r = actions(spark, root).where(F.col("action").isin("rate", "unrate"))
    return (r.withColumn("reason", rating_rejection(r)).where(F.col("reason").isNotNull())
            .select("action_id", *TRIPLE, "action", "score", "acted_at", "reason"))


def fold_ratings(a: DataFrame) -> DataFrame:
    v = valid_rating_events(a)
    g = v.groupBy(*TRIPLE).agg(
        F.max(F.struct("acted_at", "action_id", "action", "score")).alias("_last"),
        F.min(F.when(F.col("action") == "rate", F.col("acted_at"))).alias("first_rated_at"))
    return (g.where(F.col("_last.action") == "rate")
            .select(*TRIPLE, F.col("_last.score").alias("score"),
                    F.col("_last.acted_at").alias("rated_at"), "first_rated_at"))


def rating_fold(spark: SparkSession, root: str) -> DataFrame:
    """Each member's current score per target: the latest valid rate, unless withdrawn."""
    return fold_ratings(actions(spark, root))


_VALID_RATINGS_SQL = """
WITH a AS (SELECT DISTINCT * FROM member_actions),
v AS (SELECT * FROM a WHERE action IN ('rate', 'unrate') AND target_kind IN ('dataset', 'tool', 'connector', 'playground')
      AND acted_at >= account_created_at + INTERVAL 24 HOUR AND (action <> 'rate' OR coalesce(score BETWEEN 1 AND 5, false))),
l AS (SELECT user_id, target_kind, target_id, arg_max(action, (acted_at, action_id)) AS last_action,
        arg_max(score, (acted_at, action_id)) AS last_score, max(acted_at) AS rated_at,
        min(acted_at) FILTER (WHERE action = 'rate') AS first_rated_at FROM v GROUP BY ALL)
"""

RATING_FOLD_SQL = _VALID_RATINGS_SQL + """
SELECT user_id, target_kind, target_id, last_score AS score, rated_at, first_rated_at FROM l WHERE last_action = 'rate'
"""


def rating_aggregate_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Average score and count per target; zero for targets whose ratings were withdrawn."""
    a = actions(spark, root)
    targets = valid_rating_events(a).select(*TARGET).distinct()
    current = (fold_ratings(a).groupBy(*TARGET)
               .agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("rating_count")))
    return (targets.join(current, TARGET, "left")
            .select(*TARGET, F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"),
                    F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count")))


RATING_AGGREGATE_REFRESH_SQL = _VALID_RATINGS_SQL + """
, c AS (SELECT target_kind, target_id, avg(last_score) AS avg_score, count(*) AS n FROM l WHERE last_action = 'rate' GROUP BY ALL)
SELECT t.target_kind, t.target_id, coalesce(c.avg_score, 0.0) AS avg_score, coalesce(c.n, 0) AS rating_count
FROM (SELECT DISTINCT target_kind, target_id FROM v) t LEFT JOIN c USING (target_kind, target_id)
"""


def ratings_with_viewer(anchors: DataFrame, aggregates: DataFrame, ratings: DataFrame,
                        viewer: str) -> DataFrame:
    """Each anchor (target_kind, target_id) with its rating aggregate and the viewer's
    own current score (two left joins; zeros when nobody rated it)."""
    mine = (ratings.where(F.col("user_id") == viewer)
            .select(*TARGET, F.col("score").alias("my_score")))
    return (anchors.join(aggregates, TARGET, "left").join(mine, TARGET, "left")
            .select(*TARGET, F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"),
                    F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count"),
                    "my_score"))


def bookmarked_among(bookmarks: DataFrame, user: str, pairs: DataFrame) -> DataFrame:
    """Which of the (target_kind, target_id) pairs the user has bookmarked (a semi-join)."""
    mine = bookmarks.where(F.col("user_id") == user).select(*TARGET)
    return pairs.join(mine, TARGET, "left_semi")


def rated_among(aggregates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rating aggregates of the listed pairs that have at least one rating."""
    return aggregates.join(pairs.select(*TARGET).distinct(), TARGET).where(F.col("rating_count") > 0)


# ---------------------------------------------------------------- bookmarks

def bookmark_state(spark: SparkSession, root: str) -> DataFrame:
    """Current bookmarks: triples toggled an odd number of times, with the last toggle."""
    t = actions(spark, root).where(F.col("action") == "bookmark_toggle")
    g = t.groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("_n"),
                               F.max("acted_at").alias("bookmarked_at"))
    return g.where(F.col("_n") % 2 == 1).select(*TRIPLE, "bookmarked_at")


BOOKMARK_STATE_SQL = """
SELECT user_id, target_kind, target_id, max(acted_at) AS bookmarked_at
FROM (SELECT DISTINCT * FROM member_actions) WHERE action = 'bookmark_toggle'
GROUP BY ALL HAVING count(*) % 2 = 1
"""


# ---------------------------------------------------------------- reports

def reports_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_events").dropDuplicates(["event_id"])


def fold_reports(events: DataFrame) -> DataFrame:
    """One report per (reporter, target) with its open reason and frozen resolution.

    A report is created by the first valid filing; the first valid resolution after
    that closes it; the reason and body are those of the last filing before closing.
    The result keeps the resolving event id in ``resolved_event_id``.
    """
    e = events.where(F.col("reporter_id").isNotNull())
    filed = e.where((F.col("event_kind") == "filed") & F.col("reason_category").isin(REASONS))
    resolved = e.where((F.col("event_kind") == "resolved") & F.col("action_taken").isin(ACTIONS))
    created = filed.groupBy(*REPORT_KEY).agg(
        F.min(F.struct("occurred_at", "event_id")).alias("_c"))
    res = (resolved.join(created, REPORT_KEY)
           .where(F.struct("occurred_at", "event_id") > F.col("_c"))
           .groupBy(*REPORT_KEY)
           .agg(F.min(F.struct("occurred_at", "event_id", "moderator_id", "action_taken",
                               "resolution_note")).alias("_r")))
    latest = (filed.join(res, REPORT_KEY, "left")
              .where(F.col("_r").isNull()
                     | (F.struct("occurred_at", "event_id")
                        < F.struct(F.col("_r.occurred_at"), F.col("_r.event_id"))))
              .groupBy(*REPORT_KEY)
              .agg(F.max(F.struct("occurred_at", "event_id", "reason_category", "body"))
                   .alias("_l")))
    out = created.join(latest, REPORT_KEY).join(res, REPORT_KEY, "left")
    return out.select(*REPORT_KEY,
                      F.col("_l.reason_category").alias("reason_category"),
                      F.col("_l.body").alias("body"),
                      F.col("_c.occurred_at").alias("created_at"),
                      F.col("_r.occurred_at").alias("resolved_at"),
                      F.col("_r.moderator_id").alias("moderator_id"),
                      F.col("_r.action_taken").alias("action_taken"),
                      F.col("_r.resolution_note").alias("resolution_note"),
                      F.col("_r.event_id").alias("resolved_event_id"))


def report_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One report per reporter and target after all filings and resolutions."""
    return fold_reports(reports_events(spark, root)).drop("resolved_event_id")


_REPORTS_SQL = """
WITH e AS (SELECT * FROM report_events WHERE reporter_id IS NOT NULL),
f AS (SELECT * FROM e WHERE event_kind = 'filed' AND reason_category IN ('spam','harassment','off_topic','illegal','inaccurate','other')),
c AS (SELECT reporter_id, target_kind, target_id, min((occurred_at, event_id)) AS ck FROM f GROUP BY ALL),
r AS (SELECT e.reporter_id, e.target_kind, e.target_id, min((e.occurred_at, e.event_id)) AS rk,
             arg_min(e.occurred_at, (e.occurred_at, e.event_id)) AS resolved_at,
             arg_min(e.event_id, (e.occurred_at, e.event_id)) AS resolved_event_id,
             arg_min(e.moderator_id, (e.occurred_at, e.event_id)) AS moderator_id,
             arg_min(e.action_taken, (e.occurred_at, e.event_id)) AS action_taken,
             arg_min(e.resolution_note, (e.occurred_at, e.event_id)) AS resolution_note
      FROM e JOIN c USING (reporter_id, target_kind, target_id)
      WHERE e.event_kind = 'resolved' AND e.action_taken IN ('hide','keep','delete','warn_author') AND (e.occurred_at, e.event_id) > c.ck
      GROUP BY ALL),
l AS (SELECT f.reporter_id, f.target_kind, f.target_id,
             arg_max(f.reason_category, (f.occurred_at, f.event_id)) AS reason_category,
             arg_max(f.body, (f.occurred_at, f.event_id)) AS body
      FROM f LEFT JOIN r USING (reporter_id, target_kind, target_id)
      WHERE r.rk IS NULL OR (f.occurred_at, f.event_id) < r.rk GROUP BY ALL),
rep AS (SELECT c.reporter_id, c.target_kind, c.target_id, l.reason_category, l.body, c.ck[1] AS created_at,
               r.resolved_at, r.moderator_id, r.action_taken, r.resolution_note, r.resolved_event_id
        FROM c JOIN l USING (reporter_id, target_kind, target_id) LEFT JOIN r USING (reporter_id, target_kind, target_id))
"""

REPORT_UPSERT_SQL = _REPORTS_SQL + """
SELECT reporter_id, target_kind, target_id, reason_category, body, created_at, resolved_at, moderator_id,
  action_taken, resolution_note FROM rep
"""


def auto_hide(reports: DataFrame, threshold: int = AUTO_HIDE_THRESHOLD) -> DataFrame:
    """Per target, the first report that brings its open reports to ``threshold``.

    A running sum over +1 (creation) and -1 (resolution) per target. At one instant
    resolutions come first, then creations one by one in order of the reporter, so that of
    three reports created together the third triggers. A report resolved at the instant of
    its creation was never open.
    """
    open_once = reports.where(~F.col("resolved_at").eqNullSafe(F.col("created_at")))
    event = lambda t, delta: open_once.select(*TARGET, F.struct(F.col(t).alias("t"), F.lit(delta > 0).alias("is_creation"), "reporter_id").alias("at"),
                                              F.lit(delta).alias("delta"))
    events = event("created_at", 1).unionByName(event("resolved_at", -1).where("at.t IS NOT NULL"))
    swept = group_running_sum(events, TARGET, "at", "delta", "open")
    first = swept.where(F.col("at.is_creation") & (F.col("open") >= threshold)).groupBy(*TARGET).agg(F.min("at").alias("_f"))
    return first.select(*TARGET, F.col("_f.t").alias("hidden_at"), F.col("_f.reporter_id").alias("trigger_reporter"))


def report_auto_hide(spark: SparkSession, root: str) -> DataFrame:
    """Targets hidden automatically when their open reports first reach three."""
    return auto_hide(fold_reports(reports_events(spark, root)))


_AUTO_HIDE_SQL = """
, ev AS (SELECT target_kind, target_id, created_at AS t, 1 AS delta, reporter_id, true AS is_creation FROM rep
           WHERE resolved_at IS DISTINCT FROM created_at
         UNION ALL SELECT target_kind, target_id, resolved_at, -1, reporter_id, false FROM rep WHERE resolved_at <> created_at),
sw AS (SELECT *, sum(delta) OVER (PARTITION BY target_kind, target_id ORDER BY t, is_creation, reporter_id) AS open FROM ev),
ah AS (SELECT target_kind, target_id, min(t) AS hidden_at, arg_min(reporter_id, (t, reporter_id)) AS trigger_reporter
       FROM sw WHERE is_creation AND open >= 3 GROUP BY ALL)
"""

REPORT_AUTO_HIDE_SQL = _REPORTS_SQL + _AUTO_HIDE_SQL + "SELECT * FROM ah"


def resolution_state(reports: DataFrame) -> DataFrame:
    """Final visibility per reported target and its count of open reports.

    Events in (time, auto-hide first, event id) order: auto-hide and ``hide`` hide,
    ``keep`` shows, ``warn_author`` changes nothing, ``delete`` is final.
    """
    hidden = auto_hide(reports).select(*TARGET, F.col("hidden_at").alias("t"),
                                       F.lit(0).alias("prio"), F.lit(None).cast("long").alias("eid"),
                                       F.lit("hidden").alias("state"))
    res = (reports.where(F.col("action_taken").isin("hide", "keep", "delete"))
           .select(*TARGET, F.col("resolved_at").alias("t"), F.lit(1).alias("prio"),
                   F.col("resolved_event_id").alias("eid"),
                   F.when(F.col("action_taken") == "hide", "hidden")
                   .when(F.col("action_taken") == "keep", "visible")
                   .otherwise("deleted").alias("state")))
    ev = hidden.unionByName(res)
    last = ev.groupBy(*TARGET).agg(
        F.max(F.struct("t", "prio", "eid", "state")).alias("_last"),
        F.max((F.col("state") == "deleted").cast("int")).alias("_deleted"))
    per_target = reports.groupBy(*TARGET).agg(
        F.count(F.when(F.col("resolved_at").isNull(), F.lit(1))).alias("open_reports"))
    out = per_target.join(last, TARGET, "left")
    state = (F.when(F.col("_deleted") == 1, F.lit("deleted"))
             .when(F.col("_last").isNotNull(), F.col("_last.state")).otherwise(F.lit("visible")))
    return out.select(*TARGET, state.alias("state"), F.col("open_reports").cast("long"))


def report_resolution_state(spark: SparkSession, root: str) -> DataFrame:
    """Visible, hidden or deleted per reported target after hiding and resolutions."""
    return resolution_state(fold_reports(reports_events(spark, root)))


REPORT_RESOLUTION_STATE_SQL = _REPORTS_SQL + _AUTO_HIDE_SQL + """
, sev AS (SELECT target_kind, target_id, hidden_at AS t, 0 AS prio, NULL::BIGINT AS eid, 'hidden' AS state FROM ah
          UNION ALL SELECT target_kind, target_id, resolved_at, 1, resolved_event_id,
            CASE action_taken WHEN 'hide' THEN 'hidden' WHEN 'keep' THEN 'visible' ELSE 'deleted' END
          FROM rep WHERE action_taken IN ('hide', 'keep', 'delete')),
lst AS (SELECT target_kind, target_id, arg_max(state, (t, prio, eid)) AS last_state, bool_or(state = 'deleted') AS del
        FROM sev GROUP BY ALL)
SELECT p.target_kind, p.target_id,
  CASE WHEN lst.del THEN 'deleted' WHEN lst.last_state IS NOT NULL THEN lst.last_state ELSE 'visible' END AS state,
  p.open_reports
FROM (SELECT target_kind, target_id, count(*) FILTER (WHERE resolved_at IS NULL) AS open_reports FROM rep GROUP BY ALL) p
LEFT JOIN lst USING (target_kind, target_id)
"""


# ---------------------------------------------------------------- comment threads

def nest_threads(comments: DataFrame) -> DataFrame:
    """Root comments with their direct replies in (created_at, id) order.

    Input columns: id, parent_id (null for a root), target_kind, target_id, created_at,
    author, body. A reply whose parent is missing, is itself a reply or belongs to another
    target is an orphan and is dropped. Replies are gathered per root, which is bounded by
    one thread.
    """
    roots = comments.where(F.col("parent_id").isNull()).drop("parent_id")
    parents = roots.select(*TARGET, F.col("id").alias("parent_id"))
    replies = comments.join(parents, [*TARGET, "parent_id"])
    grouped = (replies.groupBy(F.col("parent_id").alias("id"))
               .agg(F.sort_array(F.collect_list(F.struct("created_at", "id", "author", "body"))).alias("_r"))
               .select("id", F.transform("_r", lambda r: F.struct(*[r[c].alias(c) for c in ("id", "author", "body", "created_at")])).alias("replies")))
    out = roots.join(grouped, "id", "left").withColumn("replies", F.coalesce("replies", F.array().cast(grouped.schema["replies"].dataType)))
    return out.select("id", *TARGET, "created_at", "author", "body", "replies", F.size("replies").alias("reply_count"))


def comment_thread_nest(spark: SparkSession, root: str) -> DataFrame:
    """Every root comment of the community with its replies."""
    return nest_threads(read_table(spark, root, "comments").select(
        F.col("comment_id").alias("id"), "parent_id", *TARGET, "created_at", F.col("user_id").alias("author"), F.col("body_md").alias("body")))


COMMENT_THREAD_NEST_SQL = """
WITH r AS (SELECT p.comment_id AS id, list({'id': c.comment_id, 'author': c.user_id, 'body': c.body_md, 'created_at': c.created_at}
                                           ORDER BY c.created_at, c.comment_id) AS replies
           FROM comments c JOIN comments p ON p.parent_id IS NULL AND p.comment_id = c.parent_id AND p.target_kind = c.target_kind AND p.target_id = c.target_id
           GROUP BY ALL)
SELECT c.comment_id AS id, target_kind, target_id, created_at, user_id AS author, body_md AS body, coalesce(r.replies, []) AS replies,
  coalesce(len(r.replies), 0)::INT AS reply_count
FROM comments c LEFT JOIN r ON r.id = c.comment_id WHERE c.parent_id IS NULL
"""


def orphan_replies(comments: DataFrame) -> DataFrame:
    """Replies dropped from the nest because their parent is not a root comment."""
    root_ids = comments.where(F.col("parent_id").isNull()).select(F.col("id").alias("parent_id"))
    return comments.where(F.col("parent_id").isNotNull()).join(root_ids, "parent_id", "left_anti")


def comment_page_publish(spark: SparkSession, root: str) -> DataFrame:
    """Comment pages as readers see them: roots with their replies, numbered per target.

    Deleted and hidden comments keep their place with a notice instead of their text.
    """
    comments = read_table(spark, root, "comments")
    target = ["target_kind", "target_id"]
    roots = comments.where("depth = 0").withColumn("root_id", F.col("comment_id")).withColumn("root_at", F.col("created_at"))
    above = roots.select(*target, F.col("comment_id").alias("parent_id"), "root_at")
    replies = comments.where("depth = 1").join(above, [*target, "parent_id"]).withColumn("root_id", F.col("parent_id"))
    shown = roots.unionByName(replies)
    state = report_resolution_state(spark, root).where("target_kind = 'comment'").select(F.col("target_id").alias("comment_id"), "state")
    shown = shown.join(state, "comment_id", "left")
    shown = (shown.withColumn("is_deleted", F.col("deleted_at").isNotNull() | F.coalesce(F.col("state") == "deleted", F.lit(False)))
             .withColumn("is_hidden", F.coalesce(F.col("state") == "hidden", F.lit(False))))
    text = (F.when(F.col("is_deleted"), "[deleted]").when(F.col("is_hidden"), "[hidden by community reports]")
            .otherwise(F.coalesce("body_md", F.lit(""))))
    order = [F.col(c) for c in ("root_at", "root_id", "depth", "created_at", "comment_id")]
    placed = group_rank(shown.select("comment_id", *target, "root_id", "root_at", "depth", "created_at", text.alias("text"), "is_deleted", "is_hidden"), target, order)
    return placed.select("comment_id", *target, "root_id", (F.col("rank") + 1).cast("long").alias("position"), "text", "is_deleted", "is_hidden")


COMMENT_PAGE_PUBLISH_SQL = "WITH st AS (" + REPORT_RESOLUTION_STATE_SQL + """),
t AS (SELECT c.*, c.comment_id AS root_id, c.created_at AS root_at FROM comments c WHERE depth = 0
      UNION ALL SELECT c.*, r.comment_id, r.created_at FROM comments c JOIN comments r
        ON r.depth = 0 AND r.comment_id = c.parent_id AND r.target_kind = c.target_kind AND r.target_id = c.target_id WHERE c.depth = 1),
s AS (SELECT t.*, t.deleted_at IS NOT NULL OR coalesce(st.state = 'deleted', false) AS is_deleted, coalesce(st.state = 'hidden', false) AS is_hidden
      FROM t LEFT JOIN st ON st.target_kind = 'comment' AND st.target_id = t.comment_id)
SELECT comment_id, target_kind, target_id, root_id,
  row_number() OVER (PARTITION BY target_kind, target_id ORDER BY root_at, root_id, depth, created_at, comment_id) AS position,
  CASE WHEN is_deleted THEN '[deleted]' WHEN is_hidden THEN '[hidden by community reports]' ELSE coalesce(body_md, '') END AS text, is_deleted, is_hidden
FROM s
"""


# ---------------------------------------------------------------- moderation

def moderation_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Targets with open reports, longest wait first, with the reasons and the reported text."""
    reports = fold_reports(reports_events(spark, root))
    waiting = reports.where("resolved_at IS NULL").groupBy(*TARGET, "reason_category").agg(
        F.count("*").alias("n"), F.min("created_at").alias("since")).groupBy(*TARGET).agg(
        F.sum("n").alias("open_reports"), F.min("since").alias("waiting_since"),
        F.map_from_entries(F.collect_list(F.struct("reason_category", "n"))).alias("reasons"))
    texts = read_table(spark, root, "comments").select(F.lit("comment").alias("target_kind"), F.col("comment_id").alias("target_id"), F.col("body_md").alias("text"))
    listed = waiting.join(resolution_state(reports).select(*TARGET, "state"), TARGET).join(texts, TARGET, "left")
    return global_position(listed, [F.col("waiting_since"), F.col("target_kind"), F.col("target_id")]).select(
        *TARGET, F.col("position").cast("long"), "open_reports", "reasons", "waiting_since", "state", "text")


MODERATION_WORKLIST_SQL = "WITH st AS (" + REPORT_RESOLUTION_STATE_SQL + "), rp AS (" + REPORT_UPSERT_SQL + """),
g AS (SELECT target_kind, target_id, reason_category, count(*) AS n, min(created_at) AS since FROM rp WHERE resolved_at IS NULL GROUP BY ALL),
w AS (SELECT target_kind, target_id, sum(n)::BIGINT AS open_reports, map(list(reason_category), list(n)) AS reasons, min(since) AS waiting_since FROM g GROUP BY ALL)
SELECT w.target_kind, w.target_id, row_number() OVER (ORDER BY waiting_since, w.target_kind, w.target_id) AS position,
  w.open_reports, reasons, waiting_since, st.state, c.body_md AS text
FROM w JOIN st USING (target_kind, target_id) LEFT JOIN comments c ON w.target_kind = 'comment' AND c.comment_id = w.target_id
"""


# ---------------------------------------------------------------- shelves and collections

def bookmark_shelf(spark: SparkSession, root: str) -> DataFrame:
    """Every member's bookmarks, newest first, with the dataset's slug and its ratings."""
    marks = bookmark_state(spark, root)
    slugs = read_table(spark, root, "datasets").select(F.lit("dataset").alias("target_kind"), F.col("id").alias("target_id"), "slug")
    ratings = rating_aggregate_refresh(spark, root).where("rating_count > 0").select(*TARGET, "avg_score", "rating_count")
    own = rating_fold(spark, root).select("user_id", *TARGET, F.col("score").alias("own_score"))
    shelf = marks.join(slugs, TARGET, "left").join(ratings, TARGET, "left").join(own, ["user_id", *TARGET], "left")
    placed = group_rank(shelf, ["user_id"], [F.col("bookmarked_at").desc(), F.col("target_kind"), F.col("target_id")])
    return placed.select("user_id", *TARGET, (F.col("rank") + 1).cast("long").alias("position"), "bookmarked_at", "slug", "avg_score", "rating_count", "own_score")


BOOKMARK_SHELF_SQL = "WITH b AS (" + BOOKMARK_STATE_SQL + "), a AS (" + RATING_AGGREGATE_REFRESH_SQL + "), f AS (" + RATING_FOLD_SQL + """)
SELECT b.user_id, b.target_kind, b.target_id,
  row_number() OVER (PARTITION BY b.user_id ORDER BY b.bookmarked_at DESC, b.target_kind, b.target_id) AS position,
  b.bookmarked_at, d.slug, a.avg_score, a.rating_count, f.score AS own_score
FROM b LEFT JOIN datasets d ON b.target_kind = 'dataset' AND d.id = b.target_id
LEFT JOIN a ON a.target_kind = b.target_kind AND a.target_id = b.target_id AND a.rating_count > 0
LEFT JOIN f ON f.user_id = b.user_id AND f.target_kind = b.target_kind AND f.target_id = b.target_id
"""


def collection_contents(spark: SparkSession, root: str) -> DataFrame:
    """Members' own collections with each item once, newest first; items whose dataset is gone are marked.

    Items are joined to the catalogue one by one, so a very long list is spread over tasks
    until it is put together again.
    """
    collections = read_table(spark, root, "collections").where("user_id IS NOT NULL").select("collection_id", "user_id", "name", "items")
    items = (collections.select("collection_id", F.inline("items")).groupBy("collection_id", *TARGET).agg(F.min("added_at").alias("added_at")))
    known = read_table(spark, root, "datasets").select(F.lit("dataset").alias("target_kind"), F.col("id").alias("target_id"), "slug", F.lit(True).alias("found"))
    entry = F.struct((-F.unix_micros("added_at")).alias("newest"), *TARGET, "added_at", "slug",
                     ((F.col("target_kind") == "dataset") & F.col("found").isNull()).alias("missing"))
    lists = items.join(known, TARGET, "left").groupBy("collection_id").agg(F.sort_array(F.collect_list(entry)).alias("sorted"))
    shown = F.transform("sorted", lambda x: F.struct(*[x[c].alias(c) for c in (*TARGET, "added_at", "slug", "missing")]))
    joined = collections.drop("items").join(lists, "collection_id", "left").withColumn("items", shown)
    return joined.select("collection_id", "user_id", "name", F.coalesce("items", F.array().cast(joined.schema["items"].dataType)).alias("items"))


COLLECTION_CONTENTS_SQL = """
WITH i AS (SELECT DISTINCT collection_id, unnest(items) AS x FROM collections WHERE user_id IS NOT NULL),
g AS (SELECT collection_id, x.target_kind AS target_kind, x.target_id AS target_id, min(x.added_at) AS added_at FROM i GROUP BY ALL),
e AS (SELECT g.*, d.slug, g.target_kind = 'dataset' AND d.id IS NULL AS missing
      FROM g LEFT JOIN datasets d ON g.target_kind = 'dataset' AND d.id = g.target_id),
l AS (SELECT collection_id, list({'target_kind': target_kind, 'target_id': target_id, 'added_at': added_at, 'slug': slug, 'missing': missing}
                                 ORDER BY added_at DESC, target_kind, target_id) AS items FROM e GROUP BY ALL)
SELECT c.collection_id, c.user_id, c.name, coalesce(l.items, []) AS items
FROM collections c LEFT JOIN l USING (collection_id) WHERE c.user_id IS NOT NULL
"""
