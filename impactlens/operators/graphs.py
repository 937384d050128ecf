"""Graph jobs over reply links: thread depth and author interaction components.

Both iterate joins until a fixed point. Each round's state is checkpointed
to the shared checkpoint folder, which keeps the lineage one round deep and
lets a lost executor's work be recomputed from the last round, not from the
start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions.activity import active_author
from impactlens.operators.latest import latest_versions
from impactlens.workspace import cut_lineage

#: Authors who share a label are spread over so many keys when they look up the label's own label.
SPREAD = 16

DONE, PENDING, BROKEN = "done", "pending", "broken"


def _ref(column: str, prefix: str):
    return F.when(F.col(column).startswith(prefix), F.substring(F.col(column), 4, 1 << 30))


def _step(pending: DataFrame, known: DataFrame) -> DataFrame:
    """One pointer-jumping round for the pending replies.

    Every pending pointer names a known reply, so an inner join suffices,
    which lets Spark broadcast the pending side once it is small.
    """
    targets = known.select(
        F.col("id").alias("t_id"),
        F.col("ptr").alias("t_ptr"),
        F.col("dist").alias("t_dist"),
        F.col("state").alias("t_state"),
    )
    joined = pending.join(targets, pending.ptr == targets.t_id)
    return joined.select(
        "id",
        F.when(F.col("t_state") == PENDING, F.col("t_ptr")).alias("ptr"),
        (F.col("dist") + F.col("t_dist")).alias("dist"),
        F.col("t_state").alias("state"),
    )


def thread_depth(replies: DataFrame, work: str) -> DataFrame:
    """Depth of each reply below its post; null (broken) when a chain is cut or loops.

    Pointer jumping: every pending reply points at an ancestor and knows the
    distance to it; each round it adopts its ancestor's pointer and distance,
    so chain lengths are covered in doubling steps. Replies that resolve are
    appended to a table under ``work`` and leave the iteration, so each round
    joins only the still-pending replies against the known states. A round
    that resolves nothing leaves only replies on or below a loop: broken.
    """
    spark = replies.sparkSession
    cols = [c for c in replies.columns if c in ("id", "link_id", "parent_id", "retrieved_on")]
    current = latest_versions(replies.select(*cols), ["retrieved_on"]).select("id", "link_id", "parent_id")
    current = cut_lineage(current)
    ids = current.select(F.col("id").alias("known"))
    # Replies to a post are done; only the others look up their parent.
    to_post = F.coalesce(F.col("parent_id").startswith("t3_"), F.lit(False))
    done = current.where(to_post).select(
        "id", F.lit(None).cast("string").alias("ptr"), F.lit(1).alias("dist"), F.lit(DONE).alias("state")
    )
    below = current.where(~to_post).join(ids, _ref("parent_id", "t1_") == F.col("known"), "left")
    start = done.unionByName(
        below.select(
            "id",
            F.col("known").alias("ptr"),
            F.lit(1).alias("dist"),
            F.when(F.col("known").isNotNull(), F.lit(PENDING)).otherwise(F.lit(BROKEN)).alias("state"),
        )
    )
    resolved = f"{work}/resolved"
    state = cut_lineage(start)
    state.where(F.col("state") != PENDING).write.mode("overwrite").parquet(f"{resolved}/round=0")
    pending = state.where(F.col("state") == PENDING)
    left = pending.count()
    rounds = 0
    while left:
        rounds += 1
        known = spark.read.parquet(resolved).drop("round").unionByName(pending)
        stepped = cut_lineage(_step(pending, known))
        stepped.where(F.col("state") != PENDING).write.mode("overwrite").parquet(f"{resolved}/round={rounds}")
        pending = stepped.where(F.col("state") == PENDING)
        still = pending.count()
        if still == left:
            break
        left = still
    final = spark.read.parquet(resolved).drop("round").unionByName(pending)
    depth = F.when(F.col("state") == DONE, F.col("dist"))
    return current.join(final, "id").select(
        "id", "link_id", depth.cast("int").alias("depth"), depth.isNull().alias("broken")
    )


def reply_edges(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Undirected author pairs (a < b): a reply's author and its parent's author."""
    reply_authors = replies.where(F.col("id").isNotNull() & active_author()).select(
        F.col("id").alias("p_id"), F.col("author").alias("p_author")
    ).distinct()
    post_authors = posts.where(F.col("id").isNotNull() & active_author()).select(
        F.col("id").alias("p_id"), F.col("author").alias("p_author")
    ).distinct()
    children = replies.where(active_author() & F.col("parent_id").isNotNull()).select(
        "author",
        _ref("parent_id", "t1_").alias("to_reply"),
        _ref("parent_id", "t3_").alias("to_post"),
    )
    to_replies = children.join(reply_authors, children.to_reply == reply_authors.p_id)
    to_posts = children.join(post_authors, children.to_post == post_authors.p_id)
    pairs = to_replies.select("author", "p_author").unionByName(to_posts.select("author", "p_author"))
    return (
        pairs.where(F.col("author") != F.col("p_author"))
        .select(
            F.least("author", "p_author").alias("a"),
            F.greatest("author", "p_author").alias("b"),
        )
        .distinct()
    )


def _labels_of_labels(labels: DataFrame) -> DataFrame:
    """Each author takes the label of the author whose name is its label.

    Most authors may share one label. Only labels that have moved on are looked up, and each
    is offered under several keys, over which the authors that hold it are spread.
    """
    in_use = labels.select(F.col("label").alias("author")).distinct()
    moved = labels.where(F.col("label") != F.col("author")).join(in_use, "author", "left_semi")
    offers = moved.select(
        F.col("author").alias("label"), F.col("label").alias("next"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    )
    spread = labels.withColumn("part", F.pmod(F.xxhash64("author"), F.lit(SPREAD)).cast("int"))
    return spread.join(offers, ["label", "part"], "left").select("author", F.least("label", F.coalesce("next", "label")).alias("label"))


def author_components(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """(author, component): component is the smallest name in the author's component.

    Minimum-label propagation with shortcutting. Only authors whose label
    dropped in the last round send it to their neighbours, so once few labels
    move, the message side is small (and broadcast) while the edge table is
    only scanned. Each round also takes the label of an author's label. A
    round that changes nothing is the fixed point: every edge joins equal
    labels, which are the components' smallest names.
    """
    def authors_of(df: DataFrame) -> DataFrame:
        return df.where(active_author()).select("author")

    nodes = authors_of(posts).unionByName(authors_of(replies)).distinct()
    edges = cut_lineage(reply_edges(posts, replies))
    both_ways = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    labels = cut_lineage(nodes.select("author", F.col("author").alias("label")))
    changed = labels
    while True:
        sent = changed.select(F.col("author").alias("src"), F.col("label").alias("sent"))
        offered = both_ways.join(sent, "src").groupBy("dst").agg(F.min("sent").alias("offer"))
        lowered = labels.join(offered, labels.author == offered.dst, "left").select(
            "author", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        nxt = cut_lineage(_labels_of_labels(cut_lineage(lowered)))
        changed = cut_lineage(
            nxt.join(labels.withColumnRenamed("label", "old"), "author")
            .where(F.col("label") != F.col("old"))
            .select("author", "label")
        )
        labels = nxt
        if not changed.limit(1).count():
            break
    return labels.select("author", F.col("label").alias("component"))
