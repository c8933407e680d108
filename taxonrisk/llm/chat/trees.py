"""Format the top-ranked branches of reply trees as conversations, using only DataFrame functions.

Paths are traversed by pointer doubling: after k self-joins, each message has a pointer to its
ancestor 2^k levels up, plus the message count and total score along that path. A depth of d takes
about log2(d) id-only joins, regardless of tree size. Text is joined only to the selected paths.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    nanvl,
    nullif,
    row_number,
    sort_array,
    struct,
    when,
)

from taxonrisk.llm.chat.template import ChatTemplate
from taxonrisk.runtime import Scratch, materialize


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Build :func:`format_reply_trees` input from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row, including duplicates, becomes a reply to the previous row. Null turns sort last, and
    ties are broken by role and then by text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ["turn", "role", "text"])
    )
    return turns.select(
        col("conv_id").alias("tree_id"),
        row_number().over(turn_window).alias("message_id"),
        nullif(row_number().over(turn_window) - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return one conversation for each of the top ``branches`` root-to-leaf paths per tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by highest mean score, then greatest length, then smallest leaf id. The result
    has ``tree_id``, ``leaf_id``, ``branch`` (1 is best), ``score``, ``n_turns``, the ``formatted``
    text and its ``loss_spans``: the code point offsets (end exclusive) of ``loss_roles`` text.

    A null role or text is treated as empty, and a null or NaN score as 0. Null ids are valid, but
    a message with a null or missing parent is a root. Rows with the same ids are deduplicated,
    keeping the highest score. Messages in or below a cycle have no root and are excluded. Extra
    columns are ignored, and empty input produces empty output.
    """
    with Scratch(messages.sparkSession) as scratch:
        nodes = materialize(_deduplicate_messages(messages))
        ancestor_tables = _build_ancestor_tables(nodes, scratch)
        top_leaves = _select_top_leaves(nodes, ancestor_tables[-1], branches)
        path_nodes = materialize(_expand_paths(top_leaves, ancestor_tables[:-1]))
    turns = path_nodes.join(nodes.select("node", "role", "text"), "node")
    return _render_conversations(turns, template, loss_roles)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the highest-scoring row per message, keyed by a null-safe struct of its ids."""
    id_type = messages.schema["message_id"].dataType
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))

    def node_key(id_column: str):
        return struct("tree_id", col(id_column).cast(id_type).alias("id"))

    parent = when(isnotnull("parent_id"), node_key("parent_id")).alias("parent")
    best = F.max(struct(score.alias("own_score"), "role", "text", parent)).alias("best")
    return (
        messages.groupBy(node_key("message_id").alias("node"))
        .agg(best)
        .select("node", "best.*")
    )


def _build_ancestor_tables(nodes: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Build the pointer-doubling tables. In table k, ``above`` is the ancestor 2^k levels up.

    ``above`` is null past the root. ``n_turns`` and ``total`` are the message count and total
    score from a node up to, but excluding, ``above``.
    """
    ancestor_tables = [
        nodes.selectExpr(
            "node", "parent AS above", "1L AS n_turns", "own_score AS total"
        )
    ]
    prev_n_unresolved = None
    while (
        n_unresolved := ancestor_tables[-1].filter("above IS NOT NULL").count()
    ) not in (0, prev_n_unresolved):
        prev_n_unresolved = n_unresolved
        current = ancestor_tables[-1]
        ancestors = current.toDF("above", "further", "more_turns", "more_total")
        advanced = (
            current.filter("above IS NOT NULL")
            .join(ancestors, "above", "left")
            .selectExpr(
                "node",
                "further AS above",
                "n_turns + coalesce(more_turns, 0) AS n_turns",
                "total + coalesce(more_total, 0) AS total",
            )
        )
        ancestor_tables.append(
            scratch.store(advanced.unionByName(current.filter("above IS NULL")))
        )
    return ancestor_tables


def _select_top_leaves(nodes: DataFrame, paths: DataFrame, branches: int) -> DataFrame:
    """Select the leaves of the top ``branches`` paths per tree.

    Spark applies the rank limit within each task first, so no task has to collect an entire tree.
    """
    parents = nodes.filter("parent IS NOT NULL").selectExpr("parent AS node").distinct()
    leaves = paths.filter("above IS NULL").join(parents, "node", "left_anti")
    scored = leaves.selectExpr(
        "node", "node.tree_id", "n_turns", "total / n_turns AS score"
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("score"), desc("n_turns"), "node"
    )
    ranked = scored.withColumn("branch", row_number().over(rank_window))
    return ranked.filter(col("branch") <= branches).withColumn(
        "leaf_id", col("node.id")
    )


def _expand_paths(leaves: DataFrame, ancestor_tables: Sequence[DataFrame]) -> DataFrame:
    """Expand each leaf to one row per path message with its ``turn``, halving the jump each pass."""
    path_nodes = leaves.withColumn("turn", col("n_turns"))
    for k, ancestors in reversed(list(enumerate(ancestor_tables))):
        current = struct("node", "turn")
        ancestor = struct(
            col("above").alias("node"), (col("turn") - 2**k).alias("turn")
        )
        targets = F.filter(array(current, ancestor), lambda target: target["turn"] > 0)
        expanded = path_nodes.join(
            ancestors.select("node", "above"), "node"
        ).withColumn("to", explode(targets))
        path_nodes = expanded.select(*leaves.drop("node").columns, "to.*")
    return path_nodes


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    path_keys = ["tree_id", "leaf_id"]
    escaped = turns.withColumn("body", template.escape(col("text")))
    rendered = escaped.withColumn(
        "piece", concat(template.header(col("role")), "body", lit(template.end))
    )
    cumulative_window = Window.partitionBy(*path_keys).orderBy("turn")
    end = F.sum(length("piece")).over(cumulative_window) - len(template.end)
    span = struct((end - length("body")).alias("start"), end.alias("end"))
    with_spans = rendered.withColumn("span", when(col("role").isin(*loss_roles), span))
    ordered_turns = sort_array(collect_list(struct("turn", "piece")))["piece"]
    return with_spans.groupBy(*path_keys, "branch", "score", "n_turns").agg(
        array_join(ordered_turns, "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )
