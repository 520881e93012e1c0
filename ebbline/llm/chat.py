"""Convert reply trees into training conversations with a loss mask, using only Spark built-ins.

A turn is serialized as ``<turn ROLE>``, a newline, the text, ``</turn>`` and a newline. The role is
URL-encoded. In the text, a ``<`` followed by zero or more backslashes and then ``turn`` or ``/turn``
is escaped with an extra backslash. This prevents text from opening or closing a turn and is reversible.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    first,
    floor,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from ebbline.operators.skew import (
    SlicedWindow,
    is_skewed_key,
    find_skewed_keys,
    lookup_join,
    row_count,
    sum_before,
)
from ebbline.sources.scratch import pin

TURN_START = "<turn "
ROLE_END = ">\n"
TURN_END = "</turn>\n"

# The tree column wraps conv_id in a struct, so ordinary equi-joins match even when the id is null.
_MESSAGE_KEY = ["tree", "message_id"]
_CONTENT_KEY = ["tree", "content_id"]


class ReplyTrees(NamedTuple):
    """Reply trees with structure stored separately from content, so path selection shuffles no text.

    ``links`` has one row per ``tree`` and ``message_id``, with ``score``, ``parent_id`` and ``content_id``.
    ``contents`` has the ``role`` and ``text`` of each ``tree`` and ``content_id``, and may contain duplicates.
    """

    links: DataFrame
    contents: DataFrame


def escape_turn_markers(text: Column) -> Column:
    """Escape anything in ``text`` that could be parsed as a turn marker."""
    return regexp_replace(text, r"<(?=\\*+/?turn)", r"<\\")


def unescape_turn_markers(text: Column) -> Column:
    """Reverse ``escape_turn_markers``."""
    return regexp_replace(text, r"<\\(?=\\*+/?turn)", "<")


def _with_content_id(df: DataFrame, id_col: str, *extra_cols: str) -> DataFrame:
    """Add a ``content_id`` built from ``id_col`` and a content hash that distinguishes rows sharing an id."""
    content_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    content_id = struct(
        col(id_col).alias("place"), xxhash64("role", "text").alias("hash")
    )
    return df.select(
        struct("conv_id").alias("tree"), id_col, *extra_cols, *content_cols
    ).withColumn("content_id", content_id)


def build_reply_trees(messages_df: DataFrame) -> ReplyTrees:
    """Build trees from rows of ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

    Messages are deduplicated by id, keeping the highest score. Messages with a null id are dropped.
    """
    keyed_df = _with_content_id(
        messages_df.filter("message_id IS NOT NULL"), "message_id", "parent_id", "score"
    )
    deduped_df = keyed_df.groupBy(*_MESSAGE_KEY).agg(
        F.max(struct("score", "parent_id", "content_id")).alias("best")
    )
    return ReplyTrees(
        deduped_df.select(*_MESSAGE_KEY, "best.*"),
        keyed_df.select(*_CONTENT_KEY, "role", "text"),
    )


def build_trees_from_turns(turns_df: DataFrame) -> ReplyTrees:
    """Build linear trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``, each replying to the previous row.

    Every row becomes a message, including duplicates. Null turns sort last, and ties on turn are
    broken by role and then by content hash.
    """
    keyed_df = _with_content_id(turns_df, "turn")
    order_cols = ["unnumbered", "turn", "role", "content_id"]
    sort_keys_df = keyed_df.withColumn("unnumbered", isnull("turn")).select(
        "tree", *order_cols
    )
    numbered_df = SlicedWindow.measure(sort_keys_df, ["tree"], order_cols).scan(
        sort_keys_df, {"message_id": sum_before(lit(1))}
    )
    links_df = numbered_df.selectExpr(
        *_MESSAGE_KEY,
        "0D AS score",
        "nullif(message_id, 0) - 1 AS parent_id",
        "content_id",
    )
    return ReplyTrees(links_df, keyed_df.select(*_CONTENT_KEY, "role", "text"))


def _compute_root_paths(nodes_df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return ``n_turns`` and ``total`` score for each node's root path, and ancestor tables at distances 1, 2, 4...

    Uses pointer jumping: each self-join doubles the length of the unresolved paths. If an iteration
    resolves none, the remaining paths contain cycles and are dropped.
    """
    current_df = nodes_df.selectExpr(
        *_MESSAGE_KEY,
        "parent_id AS above",
        "1L AS n_turns",
        "coalesce(double(score), 0) AS total",
    )
    resolved_df = current_df.filter("above IS NULL")
    ancestor_dfs = []
    prev_count = None
    while (
        pending_count := row_count(pending_df := current_df.filter("above IS NOT NULL"))
    ) not in (0, prev_count):
        ancestor_dfs.append(pending_df.select(*_MESSAGE_KEY, "above"))
        ancestor_paths_df = resolved_df.union(pending_df).toDF(
            "tree", "above", "further", "upper_turns", "upper_total"
        )
        current_df = pin(
            lookup_join(pending_df, ancestor_paths_df, ["tree", "above"]).selectExpr(
                *_MESSAGE_KEY,
                "further AS above",
                "n_turns + coalesce(upper_turns, 0) AS n_turns",
                "total + coalesce(upper_total, 0) AS total",
            )
        )
        resolved_df = resolved_df.union(current_df.filter("above IS NULL"))
        prev_count = pending_count
    return resolved_df, ancestor_dfs


def _join_steps(
    steps_df: DataFrame, lookup_df: DataFrame, how: str, max_branches: int | None
) -> DataFrame:
    """Join on the message key. ``max_branches`` bounds the rows per key; without it, a root may be a skewed key."""
    return lookup_join(
        pin(steps_df),
        lookup_df,
        _MESSAGE_KEY,
        how,
        heavy=None if max_branches is None else (),
    )


def select_best_paths(links_df: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the ``message_id`` and ``content_id`` at each ``position`` of each ``tree``'s best root-to-leaf paths.

    Paths are ranked by mean message score, then by length (both descending), and then by leaf id.
    The ``path`` struct holds the rank as ``branch``, the ``leaf_id`` and the ``score``. All paths
    are scored, but only the top ``max_branches`` (all if None) are expanded into rows.
    """
    nodes_df = pin(links_df)
    root_paths_df, ancestor_dfs = _compute_root_paths(nodes_df)
    parents_df = nodes_df.selectExpr("tree", "parent_id AS message_id").distinct()
    leaves_df = root_paths_df.join(parents_df, _MESSAGE_KEY, "anti")
    rank_window = Window.partitionBy("tree").orderBy(
        desc("score"), desc("n_turns"), "message_id"
    )
    ranked_df = leaves_df.withColumn("score", expr("total / n_turns")).withColumn(
        "branch", row_number().over(rank_window)
    )
    if max_branches is not None:
        # Spark also applies this limit before the shuffle, so a very wide tree does not overload a single task.
        ranked_df = ranked_df.filter(col("branch") <= max_branches)
    path_expr = "struct(branch, message_id AS leaf_id, score) AS path"
    steps_df = ranked_df.selectExpr(
        "tree", path_expr, "message_id", "n_turns - 1 AS position"
    )
    for level, ancestor_df in reversed(list(enumerate(ancestor_dfs))):
        stack_expr = f"stack(2, message_id, position, above, position - {1 << level}L) AS (message_id, position)"
        steps_df = (
            _join_steps(steps_df, ancestor_df, "left", max_branches)
            .selectExpr("tree", "path", stack_expr)
            .filter("position >= 0")
        )
    return _join_steps(
        steps_df, nodes_df.select(*_MESSAGE_KEY, "content_id"), "inner", max_branches
    )


def _attach_content_by_tree(steps_df: DataFrame, contents_df: DataFrame) -> DataFrame:
    """Add ``role`` and ``text`` to each step with a single shuffle by tree, which the path aggregation reuses.

    Content rows have a null position, so they sort just before the steps that reference them.
    """
    content_window = (
        Window.partitionBy(*_CONTENT_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined_df = steps_df.unionByName(
        contents_df, allowMissingColumns=True
    ).repartition("tree")
    content_cols = {name: first(name).over(content_window) for name in ("role", "text")}
    return combined_df.withColumns(content_cols).filter("position IS NOT NULL")


def _attach_step_content(
    steps_df: DataFrame, contents_df: DataFrame
) -> list[DataFrame]:
    """Add ``role`` and ``text`` to the steps. Skewed trees are joined on the content key, in a second DataFrame."""
    skewed_keys = sorted(
        {
            key
            for df in (steps_df, contents_df)
            for key in find_skewed_keys(df, ["tree"])
        }
    )
    if not skewed_keys:
        return [_attach_content_by_tree(steps_df, contents_df)]
    is_skewed = is_skewed_key(steps_df, ["tree"], skewed_keys)
    skewed_df = lookup_join(
        steps_df.filter(is_skewed),
        contents_df.filter(is_skewed).dropDuplicates(_CONTENT_KEY),
        _CONTENT_KEY,
        "inner",
    )
    return [
        _attach_content_by_tree(
            steps_df.filter(~is_skewed), contents_df.filter(~is_skewed)
        ),
        skewed_df,
    ]


def _format_paths(
    steps_df: DataFrame, target_role: str, part_turns: int | None
) -> DataFrame:
    part = expr(f"position DIV {part_turns}" if part_turns else "0L")
    steps_df = steps_df.withColumns(
        {
            "branch": col("path.branch"),
            "part": part,
            "body": escape_turn_markers(col("text")),
        }
    )
    group_cols = ["tree", "branch", "part"]
    formatted_turn = concat(
        lit(TURN_START), url_encode("role"), lit(ROLE_END), "body", lit(TURN_END)
    )
    end_offset = F.sum(length(formatted_turn)).over(
        Window.partitionBy(*group_cols).orderBy("position")
    )
    body_length = length("body").cast("long")
    span = struct(
        (end_offset - len(TURN_END) - body_length).alias("start"),
        body_length.alias("length"),
    )
    turn = struct("position", formatted_turn.alias("written"))
    return (
        steps_df.select(
            *group_cols,
            "path",
            turn.alias("turn"),
            when(col("role") == target_role, span).alias("span"),
        )
        .groupBy(*group_cols)
        .agg(
            first("path").alias("path"),
            array_join(sort_array(collect_list("turn"))["written"], "").alias("text"),
            sort_array(collect_list("span")).alias("loss_mask"),
        )
        .select("tree.conv_id", "path.*", "part", "text", "loss_mask")
    )


def format_conversations(
    messages: DataFrame | ReplyTrees,
    max_branches: int | None = 1,
    target_role: str = "assistant",
    part_turns: int | None = None,
) -> DataFrame:
    """Return one row per selected path: ``conv_id``, ``branch``, ``leaf_id``, ``score``, ``part``, ``text``, ``loss_mask``.

    ``messages`` is a ``ReplyTrees`` or a DataFrame accepted by ``build_reply_trees``; extra columns are ignored.
    The input is read more than once. The mask lists the zero-based ``start`` and the ``length``, in code points,
    of each text whose role is ``target_role``. Trees may have any width and depth. If a path could be too long
    for one row, set ``part_turns`` to split it into one row per ``part`` of at most that many turns.

    A null role or text is treated as empty, a null score as 0, and all null ``conv_id`` values as one
    conversation. A message whose parent is null or missing is a root. Messages are deduplicated by id,
    keeping the highest score; those with no id or no root are excluded. Empty input produces empty output.
    """
    links_df, contents_df = (
        messages if isinstance(messages, ReplyTrees) else build_reply_trees(messages)
    )
    steps_df = pin(select_best_paths(links_df, max_branches).drop("message_id"))
    formatted_dfs = [
        _format_paths(df, target_role, part_turns)
        for df in _attach_step_content(steps_df, contents_df)
    ]
    return reduce(DataFrame.union, formatted_dfs)


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), ROLE_END, 2)
        return struct(
            url_decode(parts[0]).alias("role"),
            unescape_turn_markers(parts[1]).alias("text"),
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_masked_texts(
    text: Column, loss_mask: Column, chunk_size: int = 1024
) -> Column:
    """Extract the unescaped text of each span in a loss mask.

    Spark locates a code point by scanning from the start of the string, so the conversation is chunked first.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk = floor(span["start"] / chunk_size) + 1
        num_chunks = ceil(span["length"] / chunk_size) + 1
        enclosing_text = array_join(
            F.slice(chunks, first_chunk.cast("int"), num_chunks.cast("int")), ""
        )
        return unescape_turn_markers(
            substr(
                enclosing_text,
                (span["start"] % chunk_size + 1).cast("int"),
                span["length"].cast("int"),
            )
        )

    wrapped_chunks = array(regexp_extract_all(text, lit(f"(?s).{{1,{chunk_size}}}"), 0))
    return transform(
        wrapped_chunks,
        lambda chunks: transform(loss_mask, lambda span: extract_span(chunks, span)),
    )[0]
